"""Sample documents to match target weights over a hierarchy, such as domain, language and source.

A token budget is allocated top-down. Each node splits its budget among its children by weight,
capped at each subtree's capacity. A capped child's surplus is redistributed to its siblings. Only
when all children are exhausted is the parent capped and its surplus passed to its own siblings.

Each leaf then iterates over its documents in epochs, with a new seeded shuffle per epoch, and takes
exactly its token budget from the start of that stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.llm.texts import make_temp_column_name
from sitegauge.operators.frames import get_latest_per_key
from sitegauge.operators.joins import join_by_id, lookup_join
from sitegauge.operators.ordering import OrderedGroups

# Total tokens of all documents under a node, for use in weight and budget expressions.
AVAILABLE_TOKENS_COLUMN = "subtree_tokens"

# Weights are summed as fixed-point integers (billionths), so results do not depend on row order.
_WEIGHT_UNITS = 1e9
_WEIGHT_TYPE = "decimal(28, 0)"


def weights_by_name(
    column: str, weights: Mapping[str, float], default_weight: float = 0.0
) -> Column:
    """Map the values of `column` to `weights`. Unlisted values and nulls get `default_weight`."""
    weight_cases = (
        F.when(F.col(column) == name, weight) for name, weight in weights.items()
    )
    return F.coalesce(*weight_cases, F.lit(default_weight))


def sample_weighted_mix(
    docs_df: DataFrame,
    levels: Mapping[str, Column],
    budget: Column | int,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Sample `budget` tokens, or all available, using each document at most `max_epochs` times.

    `levels` maps each hierarchy column, from the top down, to a node's weight relative to its
    siblings. A weight is an expression over `AVAILABLE_TOKENS_COLUMN` and the columns down to that
    level; the budget may be an expression over `AVAILABLE_TOKENS_COLUMN`. Nodes with a null or
    non-positive weight are excluded.

    The result has one row per sample: the id, the level columns as strings, a zero-based `epoch`,
    the document's token count and `tokens_taken`. `tokens_taken` is less than the token count only
    for the sample that exhausts a leaf's budget.

    A null level value forms its own node. Rows without an id or tokens are never sampled, and rows
    are deduplicated by id. Empty input gives empty output. Other columns are ignored. The result is
    deterministic for a given seed and set of rows, regardless of row order or partitioning.
    """
    valid_df = docs_df.select(
        F.col(id_column).alias("id"),
        _node_path(levels).alias("path"),
        F.col(tokens_column).cast("long").alias("tokens"),
    ).filter("id IS NOT NULL AND tokens > 0")
    deduplicated_df = materialize(
        get_latest_per_key(valid_df, ["id"], ["tokens", "path"])
    )
    leaves_df = materialize(
        deduplicated_df.groupBy("path").agg(
            F.sum("tokens").alias(AVAILABLE_TOKENS_COLUMN)
        )
    )
    samples_df = _sample_to_token_budget(
        deduplicated_df,
        allocate_leaf_budgets(leaves_df, levels, budget, max_epochs),
        seed,
    )
    return samples_df.select(
        F.col("id").alias(id_column),
        *(F.col("path")[depth].alias(level) for depth, level in enumerate(levels)),
        "epoch",
        F.col("tokens").alias(tokens_column),
        "tokens_taken",
    )


def select_sampled_documents(
    docs_df: DataFrame,
    samples_df: DataFrame,
    levels: Iterable[str],
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the full rows of `docs_df`, once per `epoch` in which `sample_weighted_mix` chose them.

    A leaf's samples are a prefix of a seeded ordering, so each row is only compared with its leaf's
    last sample, which avoids shuffling the text. `docs_df` must have one row per id, and every row
    must have tokens.
    """
    leaf_column = make_temp_column_name("leaf")
    cutoff_column = make_temp_column_name("last")
    leaf_key = F.xxhash64(F.to_json(_node_path(levels)))
    shuffle_key = _shuffle_key(seed, "epoch", id_column).alias("turn")
    sort_key = F.struct("epoch", shuffle_key, F.col(id_column).alias("id"))
    cutoffs_df = samples_df.groupBy(leaf_key.alias(leaf_column)).agg(
        F.max(sort_key).alias(cutoff_column)
    )
    return (
        join_by_id(
            docs_df.withColumn(leaf_column, leaf_key), cutoffs_df, leaf_column, "inner"
        )
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col(cutoff_column)["epoch"]))
        )
        .filter(sort_key <= F.col(cutoff_column))
        .drop(leaf_column, cutoff_column)
    )


def _node_path(levels: Iterable[str]) -> Column:
    return F.array(*(F.col(level).cast("string") for level in levels))


def _shuffle_key(seed: int, epoch_column: str, id_column: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch_column, id_column)


def allocate_leaf_budgets(
    leaves_df: DataFrame,
    levels: Mapping[str, Column],
    budget: Column | int,
    max_epochs: int,
) -> DataFrame:
    """Add each leaf's `budget`, given its `path` and available tokens. Reads one row per node."""
    level_dfs, nodes_df = [], leaves_df
    for depth in range(len(levels), 0, -1):
        level_dfs.append(
            _add_node_weights(
                nodes_df, list(levels)[:depth], list(levels.values())[depth - 1]
            )
        )
        nodes_df = (
            level_dfs[-1]
            .groupBy(F.col("parent").alias("path"))
            .agg(F.sum(AVAILABLE_TOKENS_COLUMN).alias(AVAILABLE_TOKENS_COLUMN))
        )
    nodes_df = nodes_df.withColumn(
        "budget", F.greatest(F.lit(budget).cast("long"), F.lit(0))
    )
    for level_df in reversed(level_dfs):
        parents_df = nodes_df.select(
            F.col("path").alias("parent"), F.col("budget").alias("to_share")
        )
        nodes_df = _allocate_sibling_budgets(
            lookup_join(level_df, parents_df, ["parent"], "inner"), max_epochs
        )
    return nodes_df


def _add_node_weights(
    nodes_df: DataFrame, columns: list[str], weight: Column
) -> DataFrame:
    level_values = (
        F.col("path")[depth].alias(column) for depth, column in enumerate(columns)
    )
    return (
        nodes_df.select(
            F.col("path").alias("subtree_path"), AVAILABLE_TOKENS_COLUMN, *level_values
        )
        .select(
            "subtree_path",
            AVAILABLE_TOKENS_COLUMN,
            (weight * _WEIGHT_UNITS).cast(_WEIGHT_TYPE),
        )
        .toDF("path", AVAILABLE_TOKENS_COLUMN, "weight")
        .filter(F.col("weight") > 0)
        .withColumn("parent", F.slice("path", 1, len(columns) - 1))
    )


def _allocate_sibling_budgets(nodes_df: DataFrame, max_epochs: int) -> DataFrame:
    """Split each parent's budget by water-filling, in one pass sorted by capacity-to-weight ratio.

    A child is capped if its share of the budget left by earlier siblings is at least its capacity.
    The remainder is split among the uncapped children and rounded to sum exactly. Only running sums
    are needed, and those of a single parent are distributed across tasks.
    """
    capacity = F.col(AVAILABLE_TOKENS_COLUMN) * max_epochs
    weight, running_weight, total_weight = map(
        F.col, ("weight", "weight_so_far", "all_weight")
    )
    with_ratio_df = nodes_df.withColumn("lasts", capacity / weight.cast("double"))
    running_sums_df = (
        OrderedGroups(with_ratio_df, ["parent"], ["lasts", "path"])
        .with_running_sum("capacity_so_far", capacity)
        .with_running_sum("weight_so_far", weight, total="all_weight")
        .rows
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(numerator.cast("double"), denominator.cast("double"))

    remaining_budget = F.col("to_share") - (F.col("capacity_so_far") - capacity)
    capped_df = running_sums_df.filter(
        remaining_budget * safe_divide(weight, total_weight - running_weight + weight)
        >= capacity
    )
    capped_totals_df = capped_df.groupBy("parent").agg(
        F.max(running_weight), F.max("capacity_so_far")
    )
    capped_weight, capped_tokens = map(F.zeroifnull, ("short_weight", "short_tokens"))

    def allocate_up_to(cumulative_weight: Column) -> Column:
        fraction = safe_divide(
            cumulative_weight - capped_weight, total_weight - capped_weight
        )
        return F.round((F.col("to_share") - capped_tokens) * fraction).cast("long")

    allocation = F.when(
        running_weight > capped_weight,
        allocate_up_to(running_weight) - allocate_up_to(running_weight - weight),
    )
    return lookup_join(
        running_sums_df,
        capped_totals_df.toDF("parent", "short_weight", "short_tokens"),
        ["parent"],
    ).select(
        "path", AVAILABLE_TOKENS_COLUMN, F.least(allocation, capacity).alias("budget")
    )


def _sample_to_token_budget(
    docs_df: DataFrame, leaves_df: DataFrame, seed: int
) -> DataFrame:
    """Sample each leaf up to its budget.

    Full epochs need no ordering, so only a leaf's last epoch is sorted, in slices.
    """
    epoch_plans_df = leaves_df.filter(F.col("budget") > 0).select(
        "path",
        F.expr(f"budget DIV {AVAILABLE_TOKENS_COLUMN}").cast("int").alias("last_epoch"),
        (F.col("budget") % F.col(AVAILABLE_TOKENS_COLUMN)).alias("remainder"),
    )
    shuffle_key = _shuffle_key(seed, "last_epoch", "id")
    keyed_df = lookup_join(docs_df, epoch_plans_df, ["path"], "inner").withColumn(
        "turn", shuffle_key
    )
    tokens = F.col("tokens")
    ordered_groups = OrderedGroups(keyed_df, ["path"], ["turn", "id"]).with_running_sum(
        "read", tokens
    )
    remaining_budget = F.col("remainder") - (F.col("read") - tokens)
    tokens_taken = F.least(
        tokens, F.when(F.col("epoch") == F.col("last_epoch"), remaining_budget)
    )
    return (
        ordered_groups.rows.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
        )
        .withColumn("tokens_taken", tokens_taken)
        .filter(F.col("tokens_taken") > 0)
    )

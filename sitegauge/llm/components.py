"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric, write_out
from sitegauge.operators.joins import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes in `edges_df`, which has long columns `a` and `b`.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, and the edges
    between the resulting groups become the next iteration's input. Ranking by node ID lets a hub
    absorb its neighbours in one step. Every third iteration ranks by hash, which shortens long
    chains by a constant factor and keeps the iteration count logarithmic in the component size.

    `component` is an arbitrary label shared by all nodes in a component. Minima are aggregated
    before the shuffle and the joins can be split, so a high-degree node never skews a single task.
    """
    edges_df, edge_count = _materialize_edges(edges_df)
    mapping_dfs = []
    while edge_count:
        mapping_dfs.append(write_out(_find_min_neighbours(edges_df, len(mapping_dfs))))
        for endpoint in ("a", "b"):
            joined_df = lookup_join(
                edges_df, mapping_dfs[-1].toDF(endpoint, "group"), [endpoint], "inner"
            )
            edges_df = joined_df.drop(endpoint).withColumnRenamed("group", endpoint)
        edges_df, edge_count = _materialize_edges(edges_df)

    # Labels include the iteration, since a later iteration may reuse the ID of a converged group.
    labels_df = edges_df.select(
        F.col("a").alias("node"), F.array("a", "b").alias("component")
    ).limit(0)
    for iteration, mapping_df in reversed(list(enumerate(mapping_dfs))):
        converged_label = F.array(F.lit(iteration), "group")
        labels_df = lookup_join(
            mapping_df, labels_df.toDF("group", "component"), ["group"]
        ).select("node", F.coalesce("component", converged_label).alias("component"))
    return labels_df


def _find_min_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Return (node, group), where group is the lowest-ranked endpoint among the node's edges."""
    rank = (
        (lambda node: F.xxhash64(node, F.lit(iteration)))
        if iteration % 3 == 2
        else F.col
    )
    min_endpoint = (
        F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b")).alias("lower")
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint
    )
    return endpoints_df.groupBy("node").agg(
        F.min_by("lower", rank("lower")).alias("group")
    )


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    canonical_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_metric(
        canonical_df.filter("a < b").distinct(), F.count("*"), keep=write_out
    )

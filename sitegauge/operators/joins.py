"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric

ROWS_PER_SALT = 10_000

# Limits the size of the broadcast salt counts. Any key outside the 10,000 most frequent holds
# less than 1/10,000 of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000

# Maximum number of IDs to broadcast, amounting to a few tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000

# Maximum measured size of broadcast join keys of any type.
MAX_BROADCAST_KEY_BYTES = 32 << 20
_BYTES_PER_KEY = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and otherwise splits
    the skewed partitions of `df`. Splitting requires both sides to come directly from a shuffle,
    which is not the case if `lookup_df` was just aggregated on the join key. Recomputing the key
    hides that partitioning from the planner.
    """
    first_key = on[0]
    return df.join(
        lookup_df.withColumn(first_key, F.greatest(first_key, first_key)), list(on), how
    )


def join_by_id(
    df: DataFrame,
    lookup_df: DataFrame,
    id_column: str,
    how: str,
    max_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Join a `df` with large rows to a narrow `lookup_df` holding a few numeric values per ID.

    `lookup_df` is materialized first and broadcast if it has at most `max_ids` rows. Otherwise
    both sides are shuffled.
    """
    lookup_df, count = materialize_with_metric(lookup_df, F.count("*"))
    return lookup_join(
        df, F.broadcast(lookup_df) if count <= max_ids else lookup_df, [id_column], how
    )


def filter_by_key_range(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter `df` to the min/max range of `column` in `keys_df`, allowing predicate pushdown."""
    min_key, max_key = keys_df.agg(F.min(column), F.max(column)).first()
    return df.filter(F.col(column).between(min_key, max_key))


def prefilter_by_id(
    df: DataFrame, ids_df: DataFrame, column: str, max_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Drop large rows whose ID in `column` is not in `ids_df`, where possible without a shuffle.

    The ID range filter is always pushed down to the scan. Above `max_ids` it is the only filter,
    so the caller must still apply the exact join once the rows are smaller.
    """
    ids = ids_df.select(column)
    count, min_id, max_id = ids.agg(F.count("*"), F.min(column), F.max(column)).first()
    in_range_df = df.filter(F.col(column).between(min_id, max_id))
    if count > max_ids:
        return in_range_df
    return in_range_df.join(F.broadcast(ids), column, "left_semi").select(*df.columns)


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    max_bytes: int = MAX_BROADCAST_KEY_BYTES,
) -> DataFrame:
    """Return the rows of `df` whose join key occurs in `keys_df`.

    A range filter on the first key column is pushed down to the scan. Keys totalling at most
    `max_bytes` are broadcast to avoid shuffling `df`. `keys_df` is read twice and should be
    cheap to compute.
    """
    keys = keys_df.select(*on).distinct()
    key_bytes = F.octet_length(F.concat_ws("", *on)) + _BYTES_PER_KEY
    total_bytes, min_key, max_key = keys.agg(
        F.sum(key_bytes), F.min(on[0]), F.max(on[0])
    ).first()
    in_range_df = df.filter(F.col(on[0]).between(min_key, max_key))
    keys = F.broadcast(keys) if (total_bytes or 0) <= max_bytes else keys
    return lookup_join(in_range_df, keys, on, "left_semi").select(*df.columns)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting for high fan-out keys, such as joining pages to their site's scans.

    AQE detects skew only from a join's input size, not its output size. Hot keys in `left` are
    therefore salted by the hash of `salt_by`, and the matching `right` rows are replicated for
    each salt. `left` is read twice and should be cheap to compute or materialized.
    """
    hot_keys = F.broadcast(
        left.groupBy(*on)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("salts"))
        .filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted = left.join(hot_keys, list(on), "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated = right.join(hot_keys, list(on), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts").join(replicated.drop("salts"), [*on, "salt"]).drop("salt")
    )

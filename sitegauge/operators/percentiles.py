"""Compute exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.operators.ordering import OrderedGroups


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each group's non-null count (`measurements`) and one percentile column per fraction.

    Values are linearly interpolated, as in Spark's `percentile`. That function holds all distinct
    values of a group in a single task's memory; this one counts each value and computes a
    cumulative sum of the counts, partitioned by value range.
    """
    value_counts = (
        df.select(*group_cols, value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = OrderedGroups(
        value_counts, group_cols, ["value"]
    ).with_running_sum("at_or_below", F.col("copies"), total="measurements")

    def percentile(fraction: float) -> Column:
        rank = (F.col("measurements") - 1) * fraction
        lower = F.min(F.when(F.col("at_or_below") > F.floor(rank), F.col("value")))
        upper = F.min(F.when(F.col("at_or_below") > F.ceil(rank), F.col("value")))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return cumulative_counts.rows.groupBy(*group_cols, "measurements").agg(
        *(percentile(fraction).alias(name) for name, fraction in fractions.items())
    )

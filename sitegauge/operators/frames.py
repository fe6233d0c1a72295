"""General-purpose DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_evenly(rows: DataFrame, *cols: str) -> DataFrame:
    """Repartition to `spark.sql.shuffle.partitions`. The explicit count prevents AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols
    )


def with_pinned_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, at this point in the query plan.

    Catalyst inlines a plain projection into every filter that references it and pushes those
    filters down. Wrapping the expression in a generator prevents both.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], may_be_skewed: bool = True
) -> DataFrame:
    """Keep one arbitrary row per key in a batch or streaming DataFrame.

    In batch queries, partial aggregation reduces a hot key's duplicates before the shuffle.
    Streaming has no equivalent, so rows are first deduplicated per input partition, in parallel.
    That step's state expires with its micro-batch, leaving one long-lived state row per key. The
    stream must not already have a watermark. Setting `may_be_skewed` to False skips the extra
    step without changing the result.
    """
    if rows.isStreaming and may_be_skewed:
        # A row with a null event time is never late, and its state can be evicted immediately.
        temp_cols = {
            "input_part": F.spark_partition_id(),
            "no_time": F.lit(None).cast("timestamp"),
        }
        watermarked = rows.withColumns(temp_cols).withWatermark("no_time", "0 seconds")
        rows = watermarked.dropDuplicatesWithinWatermark([*key, "input_part"]).drop(
            *temp_cols
        )
    return rows.dropDuplicates(list(key))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by `order_by`, with nulls first.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per partition
    before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("last")
    return rows.groupBy(*key).agg(latest).select(*key, "last.*").select(*rows.columns)


def aggregate_per_column(
    grouped: GroupedData,
    columns: Sequence[str],
    label_col: str,
    build_aggs: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Apply the same aggregations to several columns, returning one row per group and column.

    `label_col` holds the source column's name. Rows are unpivoted only after the aggregation.
    """
    agg_structs = [
        F.struct(
            F.lit(column).alias(label_col),
            *(
                agg_expr.alias(name)
                for name, agg_expr in build_aggs(F.col(column)).items()
            ),
        )
        for column in columns
    ]
    aggregated = grouped.agg(F.array(*agg_structs).alias("figures"))
    return aggregated.select("*", F.inline("figures")).drop("figures")

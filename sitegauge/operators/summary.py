"""Compute averages per device mode and build each scan's summary table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.metrics import AVERAGE_SUFFIX, METRICS, MODES, RESULT_COLUMNS
from sitegauge.operators.ordering import OrderedGroups

SUMMARY_COLUMNS = ("scan_id", "row_no", *RESULT_COLUMNS)


def compute_mode_averages(
    results: DataFrame, by: Sequence[str] = ("scan_id",)
) -> DataFrame:
    """Return the result count and each metric's mean, ignoring nulls, grouped by `by` and mode.

    Results are weighted equally across all pages and runs. Supports batch and streaming DataFrames.
    """
    means = (F.avg(metric).alias(metric) for metric in METRICS)
    return results.groupBy(*by, "mode").agg(F.count("*").alias("results"), *means)


def build_summary_table(
    results: DataFrame, order_by: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Build each scan's summary: desktop and mobile averages, then results sorted by `order_by`.

    The output has `SUMMARY_COLUMNS` plus `averaged`, the number of results in an average row (null
    for detail rows). Both average rows appear even if a mode has no results.
    """
    required_cols = dict.fromkeys(["scan_id", *order_by, *RESULT_COLUMNS])
    ordered = OrderedGroups(results.select(*required_cols), ["scan_id"], order_by)
    detail_rows = ordered.with_numbers("place").rows.withColumn(
        "row_no", F.col("place") + len(MODES)
    )
    return (
        _build_average_rows(ordered.rows)
        .unionByName(detail_rows, allowMissingColumns=True)
        .select(*SUMMARY_COLUMNS, "averaged")
    )


def _build_average_rows(results: DataFrame) -> DataFrame:
    row_structs = []
    for row_no, mode in enumerate(MODES, start=1):
        matches_mode = F.col("mode") == mode
        row_structs.append(
            F.struct(
                F.lit(row_no).cast("long").alias("row_no"),
                F.lit(mode + AVERAGE_SUFFIX).alias("mode"),
                F.count_if(matches_mode).alias("averaged"),
                *(
                    F.avg(F.when(matches_mode, F.col(metric))).alias(metric)
                    for metric in METRICS
                ),
            )
        )
    per_scan = results.groupBy("scan_id").agg(F.array(*row_structs).alias("rows"))
    return per_scan.select("scan_id", F.inline("rows"))

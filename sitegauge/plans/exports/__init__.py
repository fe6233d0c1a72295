"""Import and export summaries and URL lists as CSV files and SQL tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize, resolve_output_dir, new_scratch_path
from sitegauge.metrics import RESULT_COLUMNS
from sitegauge.operators.outcomes import tested_urls
from sitegauge.operators.summary import compute_mode_averages, build_summary_table
from sitegauge.plans.data import AuditData
from sitegauge.session import run_concurrently, apply_tuning_defaults
from sitegauge.sinks.summary_csv import (
    NOT_APPLICABLE,
    read_written_summaries,
    write_summary_csv,
)
from sitegauge.sinks.tested_urls import read_tested_urls, write_tested_urls
from sitegauge.sources.batches import split_into_range_batches
from sitegauge.sources.summary_csv import read_summary_cells, parse_summary_results
from sitegauge.stores.tables import save


def summary_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one summary CSV per scan, then read back each record's main fields and cell counts."""
    out_dir = out_dir or new_scratch_path(spark, "summary-csv")
    data = AuditData(spark, data_dir)
    summary, labels = run_concurrently(
        spark, lambda: build_summary_table(data.results()), lambda: data.labels
    )
    write_summary_csv(summary, labels, out_dir)
    return read_written_summaries(spark, out_dir).select(
        "scan_id",
        "row_no",
        "summary_path",
        "mode",
        "url",
        "run_iteration",
        F.col("performance_score").try_cast("double"),
        F.col("total_blocking_time").try_cast("double"),
        _count_cells_equal_to(NOT_APPLICABLE).alias("dash_cells"),
        _count_cells_equal_to("").alias("empty_cells"),
    )


def import_summary_files(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Load historical summary files into the typed `history` table and return per-file averages.

    `root` is not a standard data directory: it contains files named `<layout>/<scan_id>.csv`.
    """
    path = resolve_output_dir(spark, out_dir, "history")
    layout, file_name = (
        F.split_part("file", F.lit("/"), F.lit(index)) for index in (-2, -1)
    )
    scan_id = F.substring_index(file_name, ".", 1).try_cast("long")
    results = parse_summary_results(
        read_summary_cells(apply_tuning_defaults(spark), root)
    ).withColumns({"scan_id": scan_id, "layout": layout})
    return compute_mode_averages(save(results, path), by=["scan_id", "layout"])


def tested_urls_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the URLs that each scan actually tested to `urls_tested`, and read them back."""
    out_dir = out_dir or new_scratch_path(spark, "tested-urls")
    data = AuditData(spark, data_dir)
    write_tested_urls(tested_urls(data.tasks, data.reports), out_dir)
    return read_tested_urls(spark, out_dir)


def _count_cells_equal_to(value: str) -> Column:
    return len(RESULT_COLUMNS) - F.array_size(
        F.array_remove(F.array(*RESULT_COLUMNS), value)
    )

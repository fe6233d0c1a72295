"""Queries that transform raw reports into results, averages and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegauge.folders import resolve_output_dir, new_scratch_path
from sitegauge.metrics import METRICS, RESULT_COLUMNS
from sitegauge.operators.reports import (
    deduplicate_reports,
    materialize_and_check_version,
    quarantine_reports,
    filter_readable,
    triage_reports,
    filter_unreadable,
)
from sitegauge.operators.summary import (
    SUMMARY_COLUMNS,
    compute_mode_averages,
    build_summary_table,
)
from sitegauge.plans.data import AuditData
from sitegauge.session import run_concurrently, apply_tuning_defaults
from sitegauge.stores.tables import save


def report_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per readable report: four scores, six loading metrics and run time."""
    return (
        AuditData(spark, data_dir)
        .results()
        .select("report_id", "scan_id", *RESULT_COLUMNS)
    )


def report_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return unreadable reports and the reasons, and write them with raw JSON to `quarantine`."""
    path = resolve_output_dir(spark, out_dir, "quarantine")
    quarantined = quarantine_reports(AuditData(spark, data_dir).reports)
    return save(quarantined, path).drop("report_json")


def overall_mode_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average desktop and mobile scores and timings across all audited pages."""
    return compute_mode_averages(AuditData(spark, data_dir).results(*METRICS), by=[])


def scan_mode_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scan's desktop and mobile averages, without sorting or writing its results."""
    return compute_mode_averages(AuditData(spark, data_dir).results(*METRICS))


def summarize_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each scan's reports, planned or not, as two average rows followed by the results.

    Writes the rows to `summaries`, with each file sorted by scan so that a read filtered to one
    scan can skip most data pages. Unreadable reports are written to `quarantine`.
    """
    out_dir = out_dir or new_scratch_path(spark, "summaries")
    reports = AuditData(spark, data_dir).table("reports")
    triaged = materialize_and_check_version(
        deduplicate_reports(triage_reports(reports))
    )

    def write_summaries() -> DataFrame:
        summary = build_summary_table(filter_readable(triaged))
        return save(
            summary.sortWithinPartitions("scan_id", "row_no"), f"{out_dir}/summaries"
        )

    summary, _ = run_concurrently(
        spark,
        write_summaries,
        lambda: save(filter_unreadable(triaged), f"{out_dir}/quarantine"),
    )
    return summary.select(*SUMMARY_COLUMNS)

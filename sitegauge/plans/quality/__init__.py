"""Data quality checks on the extracted metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegauge.analytics import census, quality
from sitegauge.metrics import METRICS
from sitegauge.plans.data import AuditData


def metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile metric completeness and plausibility per auditor version to detect format changes."""
    return quality.profile_completeness(
        AuditData(spark, data_dir).results("auditor_version", *METRICS)
    )


def report_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw reports' JSON keys per auditor version to detect renames and type changes."""
    return census.profile_json_keys(AuditData(spark, data_dir).table("reports"))


def display_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics whose display value was misparsed due to a decimal comma or a different unit."""
    return quality.find_display_value_mismatches(AuditData(spark, data_dir).reports)


def auditor_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare auditor versions on the same pages to check whether their scores are comparable."""
    data = AuditData(spark, data_dir)
    results = data.results("requested_url", "auditor_version", "performance_score")
    return quality.compare_auditor_versions(results)

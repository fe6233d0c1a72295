"""Site-level queries and cross-site benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegauge.analytics import resources, sites, sketches
from sitegauge.folders import resolve_output_dir
from sitegauge.metrics import DISPLAY_METRICS, METRICS, SCORES
from sitegauge.plans.data import AuditData
from sitegauge.stores.tables import save


def site_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's weekly performance, with the change and a four-week moving average."""
    results = AuditData(spark, data_dir).results(
        "requested_url", "fetch_time", "performance_score"
    )
    return sites.compute_weekly_trend(results)


def site_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sites by the latest scores of their pages."""
    return sites.rank_sites(
        AuditData(spark, data_dir).results("requested_url", "fetch_time", *SCORES)
    )


def site_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up averages and counts of good and poor audits by section, by site and overall."""
    return sites.roll_up_sections(
        AuditData(spark, data_dir).results("requested_url", *SCORES)
    )


def site_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact typical and tail percentiles of each site's load metrics, which averages hide."""
    results = AuditData(spark, data_dir).results("requested_url", *DISPLAY_METRICS)
    return sites.compute_metric_percentiles(results)


def third_party_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each third-party host's usage across the audited sites and its size in bytes."""
    return resources.summarize_third_party_hosts(AuditData(spark, data_dir).reports)


def site_weight_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's bytes by resource type: scripts, images, fonts or documents."""
    return resources.summarize_weight_by_type(AuditData(spark, data_dir).reports)


def approx_common_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scripts, fonts and images that appear in at least 1% of audits."""
    return resources.find_common_resources(AuditData(spark, data_dir).reports)


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time percentiles of every metric across all sites."""
    return sketches.estimate_period_percentiles(
        AuditData(spark, data_dir).results(*METRICS)
    )


def approx_distinct_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct pages per site and month, rolled up from the stored `page_sketches`."""
    path = resolve_output_dir(spark, out_dir, "page_sketches")
    monthly_sketches = sketches.page_sketches(
        AuditData(spark, data_dir).results("requested_url")
    )
    return sketches.estimate_distinct_pages(save(monthly_sketches, path))

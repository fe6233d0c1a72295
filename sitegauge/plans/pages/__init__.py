"""Page-level analysis queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sitegauge.analytics import pages, redirects, root_causes
from sitegauge.metrics import METRICS, SCORES
from sitegauge.plans.data import AuditData


def page_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variability of each page's metrics across a scan's repeated runs."""
    return pages.compute_run_statistics(
        AuditData(spark, data_dir).results("requested_url", *METRICS)
    )


def median_run_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the median run per scan, page and mode, instead of averaging noisy runs."""
    return pages.select_median_runs(
        AuditData(spark, data_dir).results("requested_url", *METRICS)
    )


def mobile_desktop_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's desktop and mobile metrics and the gap between them."""
    data = AuditData(spark, data_dir)
    results = data.results(
        "requested_url", "performance_score", "largest_contentful_paint"
    )
    return pages.compare_device_modes(results)


def page_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose performance score fell by 0.1 or more since their previous measurement."""
    data = AuditData(spark, data_dir)
    return pages.find_regressions(
        data.results("requested_url", "performance_score"), data.scans
    )


def scan_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scan's performance change, using only pages that have an earlier measurement."""
    data = AuditData(spark, data_dir)
    return pages.compare_matched_pages(
        data.results("requested_url", "performance_score"), data.scans
    )


def scan_budget_check(
    spark: SparkSession,
    data_dir: str,
    budgets: Mapping[str, float] = pages.PERFORMANCE_BUDGETS,
) -> DataFrame:
    """Count the pages over budget per scan and loading metric, for use as a release gate."""
    return pages.summarize_budget_violations(
        AuditData(spark, data_dir).results("requested_url", *budgets), budgets
    )


def regression_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely causes of each regression: resources, audits, auditor version or machine."""
    data = AuditData(spark, data_dir)
    return root_causes.rank_causes(data.reports, data.scans)


def worst_pages_per_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-scoring pages per scan, mode and category, to prioritize fixes."""
    return pages.find_worst_pages(
        AuditData(spark, data_dir).results("requested_url", *SCORES)
    )


def slow_audit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audits that are slow outliers within their scan and distort its averages."""
    results = AuditData(spark, data_dir).results(
        "requested_url", "largest_contentful_paint"
    )
    return pages.find_slow_outliers(results)


def redirected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited URLs that redirected, so that sitemaps and URL lists can be corrected."""
    return redirects.summarize_redirect_pairs(
        AuditData(spark, data_dir).results("requested_url", "url")
    )


def redirect_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL, or flag it as a redirect loop."""
    results = AuditData(spark, data_dir).results("requested_url", "url", "fetch_time")
    return redirects.resolve_redirect_chains(results)

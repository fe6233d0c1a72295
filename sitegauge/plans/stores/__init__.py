"""Incremental updates of the stored tables, in batches of bounded size.

Every merge is idempotent, so rerunning a query with the same `out_dir`, after an interruption
or with newer input, adds only the missing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import resolve_output_dir
from sitegauge.operators.responses import is_successful_fetch
from sitegauge.plans.data import AuditData
from sitegauge.sources.batches import split_into_range_batches, split_into_file_batches
from sitegauge.stores.archive import ReportArchive
from sitegauge.stores.current import LatestResults, ResponseStore
from sitegauge.stores.daily import DailySiteMetrics
from sitegauge.stores.details import ReportDetails
from sitegauge.stores.history import ScoreHistory


def archive_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the raw reports to the append-only `archive` and return its inventory."""
    archive = ReportArchive(spark, resolve_output_dir(spark, out_dir, "archive"))
    for batch in split_into_file_batches(
        AuditData(spark, data_dir).table("reports"), "report_id"
    ):
        archive.merge(batch)
    return archive.inventory()


def report_detail_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the raw reports into `details` and return every audit with its item totals."""
    details = ReportDetails(spark, resolve_output_dir(spark, out_dir, "details"))
    for batch in split_into_file_batches(
        AuditData(spark, data_dir).reports, "report_id"
    ):
        details.merge(batch)
    return details.read()


def response_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetch log into `current_responses` and return the stored response for each URL."""
    store = ResponseStore(
        spark, resolve_output_dir(spark, out_dir, "current_responses")
    )
    for batch in split_into_file_batches(
        AuditData(spark, data_dir).responses, "response_id"
    ):
        store.merge(batch)
    return store.read().select(
        "url",
        "response_id",
        "fetched_at",
        "status",
        is_successful_fetch().alias("usable"),
        F.octet_length("body").cast("long").alias("body_bytes"),
    )


def latest_page_results_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest result for each page and device mode into `latest_results`."""
    store = LatestResults(spark, resolve_output_dir(spark, out_dir, "latest_results"))
    for batch in split_into_file_batches(
        AuditData(spark, data_dir).reports, "arrived_at"
    ):
        store.merge(batch)
    return store.read()


def daily_site_metrics_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh each site's daily averages in `daily_metrics`, applying late reports to their day."""
    store = DailySiteMetrics(spark, resolve_output_dir(spark, out_dir, "daily_metrics"))
    for batch in split_into_range_batches(
        AuditData(spark, data_dir).reports, "arrived_at"
    ):
        store.merge(batch)
    return store.read()


def page_score_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each page's accessibility, best-practices and SEO score changes in `score_history`."""
    store = ScoreHistory(spark, resolve_output_dir(spark, out_dir, "score_history"))
    for batch in split_into_file_batches(
        AuditData(spark, data_dir).reports, "arrived_at"
    ):
        store.merge(batch)
    return store.read()

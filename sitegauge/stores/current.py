"""Tables holding the latest state of each URL. Batches may be replayed or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegauge.metrics import METRICS, result_schema_ddl
from sitegauge.operators.reports import (
    AUDIT_ORDER,
    PAGE_KEY,
    flatten_reports,
    filter_known_pages,
    with_fetched_at,
)
from sitegauge.operators.responses import FETCH_ORDER
from sitegauge.sources.tables import SCHEMAS
from sitegauge.stores.keyed import KeyedTable


class ResponseStore:
    """The latest fetch of each URL, including its body. Can replace the `responses` table."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, SCHEMAS["responses"], ["url"], latest_by=FETCH_ORDER
        )

    def merge(self, responses: DataFrame) -> None:
        """Upsert responses by URL. A fetch older than the stored one has no effect."""
        self._table.keep_latest(responses)

    def read(self) -> DataFrame:
        """Return the latest response for each URL."""
        return self._table.read()


class LatestResults:
    """The latest result for each page and device mode, across all scans."""

    SCHEMA = f"""
        requested_url string, mode string, fetched_at timestamp_ntz, report_id bigint,
        scan_id bigint, url string, {result_schema_ddl(METRICS)}"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, self.SCHEMA, PAGE_KEY, latest_by=AUDIT_ORDER
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert results from `reports`. A newer result replaces the whole row, including nulls."""
        results = flatten_reports(reports)
        self._table.keep_latest(with_fetched_at(filter_known_pages(results)))

    def read(self) -> DataFrame:
        """Return the latest result for each page and mode."""
        return self._table.read()

"""Daily averages per site, recomputed when reports arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric
from sitegauge.functions.times import iso_instant
from sitegauge.metrics import METRICS, result_schema_ddl
from sitegauge.operators.reports import flatten_reports, with_site
from sitegauge.operators.summary import compute_mode_averages
from sitegauge.stores.tables import StoredTable

_DAILY_KEY_SCHEMA = "site string, mode string, fetch_date date"


class DailySiteMetrics:
    """One row per site, mode and day, partitioned by day.

    A merge appends new results to a log, then recomputes the affected days from that log. Both
    steps are idempotent, so a crash between them does not cause double counting.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._counted = StoredTable(
            spark,
            f"{path}/counted",
            f"report_id bigint, {_DAILY_KEY_SCHEMA}, {result_schema_ddl(METRICS)}",
        )
        self._days = StoredTable(
            spark,
            f"{path}/days",
            f"{_DAILY_KEY_SCHEMA}, results bigint, {result_schema_ddl(METRICS)}",
            ["fetch_date"],
        )

    def merge(self, reports: DataFrame) -> None:
        """Aggregate reports by audit date, falling back to the arrival date if it is unknown."""
        results = with_site(
            flatten_reports(reports, ["requested_url", "fetch_time", *METRICS])
        )
        fetch_date = F.to_date(F.coalesce(iso_instant("fetch_time"), "arrived_at"))
        dated_results = results.select(
            "report_id", "site", "mode", fetch_date.alias("fetch_date"), *METRICS
        )
        batch, affected_dates = materialize_with_metric(
            dated_results.distinct(), F.collect_set(F.col("fetch_date").cast("string"))
        )
        if not affected_dates:
            return
        is_affected_date = F.col("fetch_date").isin(list(affected_dates))
        new_results = batch.join(
            self._counted.read().filter(is_affected_date), "report_id", "left_anti"
        )
        self._counted.append(new_results.sortWithinPartitions("fetch_date"))
        logged_results = self._counted.read().filter(is_affected_date)
        self._days.replace_partitions(
            compute_mode_averages(logged_results, by=["site", "fetch_date"])
        )

    def read(self) -> DataFrame:
        """Return the daily averages."""
        return self._days.read()

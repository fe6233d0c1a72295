"""The append-only archive of raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.copies import first_copies
from sitegauge.operators.joins import filter_by_key_range
from sitegauge.sources.tables import SCHEMAS
from sitegauge.stores.tables import StoredTable


class ReportArchive:
    """Deduplicated raw reports, stored in large Parquet files partitioned by run and mode."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, SCHEMAS["reports"], ["run_iteration", "mode"]
        )

    def merge(self, reports: DataFrame) -> None:
        """Append the reports that are not yet archived. Replaying a batch is idempotent.

        The report JSON is shuffled once, into its partitions, and is not read for a replayed batch.
        """
        # Ids increase over time, so a range filter lets the scan skip most of the archive.
        archived = filter_by_key_range(self.read(), reports, "report_id")
        for new_reports in first_copies(reports, "report_id", archived):
            self._table.append(new_reports)

    def read(self) -> DataFrame:
        """Return the archived reports. Filters on run and mode use partition pruning."""
        # An empty string partition value is read back as null.
        return self._table.read().fillna({"mode": ""})

    def inventory(self) -> DataFrame:
        """Return the size and SHA-256 of each report's JSON, to reconcile with the source."""
        return self.read().select(
            "report_id",
            "scan_id",
            "report_path",
            "run_iteration",
            "mode",
            F.octet_length("report_json").cast("long").alias("json_bytes"),
            F.sha2("report_json", 256).alias("json_sha256"),
        )

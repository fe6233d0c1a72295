"""End-to-end scan jobs. See `scan_job.run_scans` for their outputs and restart behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegauge.folders import new_scratch_path
from sitegauge.operators.scans import LIST, SINGLE, SITEMAP
from sitegauge.plans.data import AuditData
from sitegauge.plans.scan_job import ScanOutput, run_scans, write_problem_log


def scan_problem_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect warnings and errors from every stage of each scan, so that no scan fails silently.

    Writes the log to `problems`. Use `scan_job.read_problem_log` to read the rows for one scan.
    """
    return write_problem_log(
        AuditData(spark, data_dir), out_dir or new_scratch_path(spark, "log")
    )

"""Reconcile the audit plan with the received reports and logged failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.reports import triage_reports
from sitegauge.operators.tasks import TASK_ORDER

OK = "ok"
CORRUPT = "corrupt"
FAILED = "failed"
MISSING = "missing"

# Join keys from tasks to reports and to the failure log, respectively.
REPORT_KEY = ("scan_id", "report_path")
FAILURE_KEY = ("scan_id", "url", "run_iteration", "mode")


def with_best_report(tasks: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each task's `report_id` and a `done` flag that is true if that report is readable.

    Uses the latest readable report, falling back to the latest report if none is readable.
    """
    latest_readable_id = F.max(F.when(F.col("reason").isNull(), F.col("report_id")))
    report_id = F.coalesce(latest_readable_id, F.max("report_id"))
    best_reports = (
        triage_reports(reports, [])
        .groupBy(*REPORT_KEY)
        .agg(report_id.alias("report_id"), latest_readable_id.isNotNull().alias("done"))
    )
    return lookup_join(tasks, best_reports, REPORT_KEY).fillna({"done": False})


def with_audit_outcome(
    tasks: DataFrame, reports: DataFrame, failures: DataFrame
) -> DataFrame:
    """Add each task's `status` ("ok", "corrupt", "failed" or "missing") and its `report_id`."""
    failure_keys = (
        failures.select(*FAILURE_KEY).distinct().withColumn("logged", F.lit(True))
    )
    status = (
        F.when(F.col("done"), OK)
        .when(F.col("report_id").isNotNull(), CORRUPT)
        .when(F.col("logged"), FAILED)
        .otherwise(MISSING)
    )
    joined = lookup_join(with_best_report(tasks, reports), failure_keys, FAILURE_KEY)
    return joined.select(*tasks.columns, status.alias("status"), "report_id")


def get_planned_results(results: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each result that matches a task once, with the lowest `pos` of its matching tasks."""
    first_positions = tasks.groupBy(*REPORT_KEY).agg(F.min("pos").alias("pos"))
    return lookup_join(results, first_positions, REPORT_KEY, "inner")


def compute_url_progress(tasks: DataFrame, reports: DataFrame) -> DataFrame:
    """Return (scan_id, url, tasks, done_tasks), where a done task has a readable report."""
    return (
        with_best_report(tasks, reports)
        .groupBy("scan_id", "url")
        .agg(F.count("*").alias("tasks"), F.count_if("done").alias("done_tasks"))
    )


def tested_urls(tasks: DataFrame, reports: DataFrame) -> DataFrame:
    """Return (scan_id, url, done_tasks) for the URLs with at least one readable report."""
    return (
        compute_url_progress(tasks, reports)
        .filter(F.col("done_tasks") > 0)
        .drop("tasks")
    )


def remaining_tasks(outcomes: DataFrame) -> DataFrame:
    """Return the tasks after each scan's last attempted task, numbered in order as `queue_no`.

    Tasks are deduplicated by report path, keeping the first. Failed and missing tasks before the
    resume point are not retried. Run numbers are preserved so that a resumed scan does not
    overwrite its existing reports.
    """
    sort_key = F.struct(*TASK_ORDER)
    unique_tasks = materialize(
        outcomes.groupBy(*REPORT_KEY)
        .agg(F.min(F.struct(*TASK_ORDER, "url", "status")).alias("first"))
        .select(*REPORT_KEY, "first.*")
    )
    attempted = unique_tasks.filter(F.col("status") != MISSING)
    resume_points = attempted.groupBy("scan_id").agg(F.max(sort_key).alias("stop"))
    pending = (
        lookup_join(
            unique_tasks.filter(F.col("status") == MISSING), resume_points, ["scan_id"]
        )
        .filter(F.col("stop").isNull() | (sort_key > F.col("stop")))
        .drop("stop", "status")
    )
    queue = (
        OrderedGroups(pending, ["scan_id"], TASK_ORDER).with_numbers("queue_no").rows
    )
    return queue.select(
        "scan_id", "queue_no", "url", "run_iteration", "mode", "report_path"
    )


def find_retryable_tasks(
    outcomes: DataFrame, min_success_rate: float = 0.5
) -> DataFrame:
    """Return failed and corrupt tasks whose URL and mode meet `min_success_rate`.

    `success_rate` is the fraction of successful `attempts` for that URL and mode across all scans.
    Tasks that differ only in their list position count once.
    """
    attempts = materialize(
        outcomes.filter(F.col("status") != MISSING)
        .select(*FAILURE_KEY, "report_path", "status")
        .distinct()
    )
    succeeded = F.col("status") == OK
    retryable_pages = (
        attempts.groupBy("url", "mode")
        .agg(
            F.count("*").alias("attempts"),
            F.avg(succeeded.cast("int")).alias("success_rate"),
        )
        .filter(F.col("success_rate") >= min_success_rate)
    )
    retries = lookup_join(
        attempts.filter(~succeeded), retryable_pages, ["url", "mode"], "inner"
    )
    return retries.select(*attempts.columns, "attempts", "success_rate")


def find_overwritten_files(reports: DataFrame) -> DataFrame:
    """Return the paths written by multiple reports, of which only the last remains on disk.

    `pages` counts the distinct pages among those reports. `lost_readable` is true if the remaining
    file is unreadable but an earlier one was readable.
    """
    is_readable = F.col("reason").isNull()
    writes = triage_reports(reports, ["requested_url"]).select(
        "report_path",
        "report_id",
        F.when(is_readable, F.nullif("requested_url", F.lit(""))).alias("page"),
        F.when(is_readable, F.col("report_id")).alias("readable_id"),
    )
    lost_readable = F.coalesce(F.max("readable_id") < F.max("report_id"), F.lit(False))
    return (
        writes.distinct()
        .groupBy("report_path")
        .agg(
            F.count("*").alias("writes"),
            F.count_distinct("page").alias("pages"),
            F.max("report_id").alias("kept_report_id"),
            lost_readable.alias("lost_readable"),
        )
        .filter(F.col("writes") > 1)
    )


def find_unplanned_reports(
    reports: DataFrame, tasks: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return the reports that match no task, with a `reason`. Their raw JSON is never read."""
    report_keys = reports.select("report_id", *REPORT_KEY)
    unmatched = lookup_join(
        report_keys, tasks.select(*REPORT_KEY).distinct(), REPORT_KEY, "left_anti"
    )
    planned_scans = (
        tasks.select("scan_id").distinct().withColumn("reason", F.lit("not_in_plan"))
    )
    reasons = (
        scans.select("scan_id")
        .join(planned_scans, "scan_id", "left")
        .fillna("no_tasks")
    )
    return (
        lookup_join(unmatched.distinct(), reasons, ["scan_id"])
        .fillna({"reason": "unknown_scan"})
        .select("report_id", "scan_id", "report_path", "reason")
    )

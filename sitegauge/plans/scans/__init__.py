"""Queries that plan scans and reconcile audit outcomes against the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.analytics import cleanup, planning
from sitegauge.folders import materialize, resolve_output_dir, new_scratch_path
from sitegauge.operators import outcomes, scans, url_lists
from sitegauge.operators.discovery import normalize_base_url
from sitegauge.operators.queues import DEFAULT_WORKERS
from sitegauge.plans.data import AuditData
from sitegauge.plans.scan_job import write_plan, write_queues
from sitegauge.session import apply_tuning_defaults
from sitegauge.sinks.url_lists import write_url_lists
from sitegauge.sources.url_lists import read_url_lists
from sitegauge.stores.tables import save


def scan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's options with defaults applied, its URL source and any rejection reason."""
    validated = AuditData(spark, data_dir).validated
    return validated.select("scan_id", "source", *scans.DEFAULT_OPTIONS, "rejection")


def url_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs from user-supplied CSV lists, numbered in order within each list."""
    return url_lists.number_listed_urls(AuditData(spark, data_dir).listed_urls)


def read_list_files(spark: SparkSession, root: str) -> DataFrame:
    """Like `url_list_entries`, but read CSV files under `root` instead of a data directory."""
    return url_lists.number_listed_urls(
        url_lists.listed_urls(read_url_lists(apply_tuning_defaults(spark), root))
    )


def scan_url_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's selected URLs, taken from exactly one source and capped at its limit."""
    return AuditData(spark, data_dir).selected_urls


def scan_run_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's run range, based on the run folders that existed when it started."""
    return AuditData(spark, data_dir).run_ranges


def rescan_run_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate new run ranges so all scans can rerun concurrently without overwriting each other."""
    data = AuditData(spark, data_dir)
    return scans.allocate_run_ranges(data.scans, data.table("run_folders"))


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's label and summary path, derived from its site and start time."""
    return AuditData(spark, data_dir).labels.select("scan_id", "label", "summary_path")


def plan_audit_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one task per scan, page, run and device mode, with its report path.

    Writes the auditors' task list to `tasks` and the scans that cannot run to `rejected_scans`.
    """
    return write_plan(
        AuditData(spark, data_dir), out_dir or new_scratch_path(spark, "plan")
    )


def audit_task_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every planned audit: ok, corrupt, failed or missing."""
    return _build_audit_outcomes(AuditData(spark, data_dir)).drop("report_path")


def resume_stopped_scans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pending audits of interrupted scans, in order, to `remaining_tasks`."""
    path = resolve_output_dir(spark, out_dir, "remaining_tasks")
    remaining = outcomes.remaining_tasks(
        _build_audit_outcomes(AuditData(spark, data_dir))
    )
    return save(remaining, path)


def retry_audit_tasks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the failed and corrupt audits that are likely to succeed on retry to `retries`."""
    path = resolve_output_dir(spark, out_dir, "retries")
    return save(
        outcomes.find_retryable_tasks(
            _build_audit_outcomes(AuditData(spark, data_dir))
        ),
        path,
    )


def overwritten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report files written more than once, and whether a valid report was lost."""
    return outcomes.find_overwritten_files(AuditData(spark, data_dir).reports)


def unplanned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reports that no scan summary would include, with the reason."""
    data = AuditData(spark, data_dir)
    return outcomes.find_unplanned_reports(
        data.table("reports"), materialize(data.tasks), data.scans
    )


def url_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that a scan audits more than once, under duplicate or variant URLs."""
    return planning.find_duplicate_pages(AuditData(spark, data_dir).selected_urls)


def cleaned_url_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each scan's next URL list: resolve redirects, deduplicate and drop dead pages.

    Returns the action taken for every URL and writes the lists to a new directory in
    `next_url_lists`.
    """
    data = AuditData(spark, data_dir)
    results = data.results("url", "requested_url", "fetch_time")
    url_actions = materialize(
        cleanup.clean_work_lists(data.selected_urls, results, data.failures)
    )
    retained_urls = url_actions.filter(F.col("action") == cleanup.ACTION_KEPT).select(
        "scan_id", "new_pos", "target"
    )
    root = resolve_output_dir(spark, out_dir, "next_url_lists")
    write_url_lists(retained_urls.toDF("scan_id", "pos", "url"), root)
    return url_actions


def sitemap_audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sitemap scan's site coverage: discovered, selected and tested pages."""
    data = AuditData(spark, data_dir, scans.SITEMAP)
    base_urls = scans.filter_accepted(data.validated).select(
        "scan_id", "max_urls", normalize_base_url().alias("base")
    )
    data.pages = materialize(data.pages)
    progress = outcomes.compute_url_progress(data.tasks, data.own_reports)
    return planning.compute_audit_coverage(base_urls, data.pages, progress)


def scan_time_estimate(
    spark: SparkSession, data_dir: str, time_limit: float = planning.TIME_LIMIT_SECONDS
) -> DataFrame:
    """Estimate each scan's total auditor time from the historical durations of its pages."""
    data = AuditData(spark, data_dir)
    results = data.results("requested_url", "timing_total")
    return planning.estimate_scan_duration(data.tasks, results, time_limit)


def audit_worker_queues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workers: int = DEFAULT_WORKERS,
    time_limit: float = planning.TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Balance each scan's audits across its workers, so that no two write the same file.

    Writes the assignments to `queues`. Use `scan_job.read_queue` to read one worker's tasks.
    """
    out_dir = out_dir or new_scratch_path(spark, "queues")
    return write_queues(AuditData(spark, data_dir), out_dir, workers, time_limit)


def _build_audit_outcomes(data: AuditData) -> DataFrame:
    return outcomes.with_audit_outcome(data.tasks, data.reports, data.failures)

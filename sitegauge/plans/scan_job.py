"""End-to-end scan job, from scan options to published summaries."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.analytics.planning import TIME_LIMIT_SECONDS, add_expected_duration
from sitegauge.folders import materialize, materialize_with_metric
from sitegauge.metrics import MODES, RESULT_COLUMNS, result_schema_ddl
from sitegauge.operators import problems, scans
from sitegauge.operators.joins import lookup_join, prefilter_by_id
from sitegauge.operators.outcomes import get_planned_results
from sitegauge.operators.queues import DEFAULT_WORKERS, assign_worker_queues
from sitegauge.operators.reports import (
    QUARANTINE_SCHEMA,
    check_version,
    deduplicate_reports,
    materialize_and_check_version,
    filter_readable,
    triage_reports,
    filter_unreadable,
    version_key,
)
from sitegauge.operators.summary import SUMMARY_COLUMNS, build_summary_table
from sitegauge.operators.tasks import TASK_ORDER, flag_collisions
from sitegauge.plans.data import AuditData
from sitegauge.session import run_concurrently
from sitegauge.sinks.summary_csv import write_summary_csv
from sitegauge.sinks.summary_sql import SqlTable
from sitegauge.stores.keyed import KeyedTable
from sitegauge.stores.tables import StoredTable, load, save

log = logging.getLogger(__name__)

SUMMARIES_SCHEMA = f"scan_id bigint, row_no bigint, revision int, {result_schema_ddl(RESULT_COLUMNS)}, averaged bigint"
LEDGER_SCHEMA = """
    scan_id bigint, source string, outcome string, urls bigint, tasks bigint, results bigint,
    summary_path string, discovered bigint, revision int"""
RUN_RANGES_SCHEMA = "scan_id bigint, start_run bigint, end_run bigint"
INPUT_DIGESTS_SCHEMA = "scan_id bigint, digest decimal(38, 0)"

_REPORT_DIGEST_COLUMNS = (
    "report_id",
    "report_path",
    "run_iteration",
    "mode",
    "report_json",
)


@dataclass(frozen=True)
class ScanOutput:
    """Stored rows for the scans in a `run_scans` call, in `SUMMARIES_SCHEMA` and `LEDGER_SCHEMA`."""

    stored_summary: DataFrame
    stored_ledger: DataFrame

    @property
    def summary(self) -> DataFrame:
        """The summary rows as published to the CSV files and the database."""
        return self.stored_summary.select(*SUMMARY_COLUMNS)

    @property
    def ledger(self) -> DataFrame:
        """Each scan's outcome and its URL, task and result counts."""
        return self.stored_ledger.drop("discovered", "revision")


def write_plan(data: AuditData, out_dir: str) -> DataFrame:
    """Write `tasks`, `run_ranges` and `rejected_scans` under `out_dir` and return the tasks."""
    load_planned_run_ranges(data, out_dir)
    unflagged_tasks = data.tasks
    tasks, *_ = run_concurrently(
        data.spark,
        lambda: save(flag_collisions(materialize(unflagged_tasks)), f"{out_dir}/tasks"),
        lambda: write_new_run_ranges(data, out_dir),
        lambda: save(
            scans.filter_rejected(data.validated), f"{out_dir}/rejected_scans"
        ),
        lambda: _warn_on_fallbacks(data),
    )
    if data.probe_base_urls:
        write_discovery_results(data, out_dir)
    return tasks


def load_planned_run_ranges(data: AuditData, out_dir: str) -> None:
    """Load the run ranges stored in `out_dir` into `data`, so scans keep their run numbers."""
    data.planned_runs = StoredTable(
        data.spark, f"{out_dir}/run_ranges", RUN_RANGES_SCHEMA
    ).read()


def write_new_run_ranges(data: AuditData, out_dir: str) -> None:
    """Append run ranges for the scans that have none in `out_dir` yet."""
    run_ranges_table = StoredTable(
        data.spark, f"{out_dir}/run_ranges", RUN_RANGES_SCHEMA
    )
    run_ranges_table.append(
        data.run_ranges.join(run_ranges_table.read(), "scan_id", "left_anti")
    )


def write_queues(
    data: AuditData,
    out_dir: str,
    workers: int = DEFAULT_WORKERS,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Assign tasks to workers and write them to `queues`, sorted for `read_queue`."""
    results = data.results("requested_url", "timing_total")
    timed_tasks = add_expected_duration(
        data.tasks, results, time_limit, cut_off=True
    ).drop("is_known")
    queues = assign_worker_queues(timed_tasks, workers).orderBy(
        "scan_id", "worker", "queue_no"
    )
    return save(queues, f"{out_dir}/queues")


def read_queue(
    spark: SparkSession, out_dir: str, scan_id: int, worker: int
) -> DataFrame:
    """Read one worker's tasks in order. Predicate pushdown skips other workers' row groups."""
    is_worker_task = (F.col("scan_id") == scan_id) & (F.col("worker") == worker)
    return load(spark, f"{out_dir}/queues").filter(is_worker_task).orderBy("queue_no")


def write_discovery_results(data: AuditData, out_dir: str) -> None:
    """Write `fetch_errors`, plus `unanswered_scans` and `page_counts` if probing is enabled."""
    save(data.fetch_errors, f"{out_dir}/fetch_errors")
    if data.probe_base_urls:
        unanswered = data.origins.filter(F.col("origin").isNull())
        save(
            data.bases.join(unanswered, "scan_id", "left_semi"),
            f"{out_dir}/unanswered_scans",
        )
        save(
            data.url_counts.join(data.bases, "scan_id", "left_semi"),
            f"{out_dir}/page_counts",
        )


def write_problem_log(data: AuditData, out_dir: str) -> DataFrame:
    """Write every scan's warnings and errors to `problems`, sorted for `read_problem_log`."""
    reports = triage_reports(data.own_reports, ["auditor_version"])
    tasks, triaged = run_concurrently(
        data.spark,
        lambda: data.tasks,
        lambda: materialize_and_check_version(deduplicate_reports(reports)),
    )
    scan_problems = problems.find_scan_problems(
        data.validated, data.fallbacks, data.fetch_errors, tasks, triaged, data.failures
    )
    events = (problems.SITEMAP_FALLBACK, problems.NO_RESULTS)
    event_metrics = F.array(
        *(
            problems.summarize_affected_scans(F.col("event") == event)
            for event in events
        )
    )
    scan_problems, affected_by_event = materialize_with_metric(
        scan_problems, event_metrics
    )
    for event, affected_scans in zip(events, affected_by_event):
        problems.log_scan_warning(event, *affected_scans)
    return save(
        scan_problems.orderBy("scan_id", "event", "subject"), f"{out_dir}/problems"
    )


def read_problem_log(spark: SparkSession, out_dir: str, scan_id: int) -> DataFrame:
    """Read one scan's problems, errors first. Predicate pushdown skips other scans' row groups."""
    scan_problems = load(spark, f"{out_dir}/problems").filter(
        F.col("scan_id") == scan_id
    )
    return scan_problems.orderBy("level", "event", "subject")


def run_scans(
    data: AuditData, out_dir: str, database: SqlTable | None = None
) -> ScanOutput:
    """Plan the scans in `data`, match their reports to the plan and publish their summaries.

    Under `out_dir`, writes one CSV per scan with results (at its `summary_path` in `csv`) and the
    tables `summaries`, `ledger`, `rejected_scans`, `fetch_errors` and `quarantine`. This run's
    invalid input goes to the last three and does not affect other scans. The summaries are also
    written to `database`, if one is given.

    The job is idempotent. A scan with new results is republished in full with a higher `revision`,
    and all other scans are left unchanged. `summaries` is written first and `ledger` last, so a
    revision mismatch between them means that publishing the scan was interrupted.

    A completed run records a digest of each scan's plan and reports in `input_digests`. The next
    run parses and matches reports only for the scans whose digest has changed.
    """
    log.info("Planning audits and reading reports")
    load_planned_run_ranges(data, out_dir)
    (digests, tasks, triaged, quarantined), labelled_scans = run_concurrently(
        data.spark,
        lambda: _read_changed_scans(data, out_dir),
        lambda: materialize(scans.label_scans(data.validated, data.listed_urls)),
    )
    log.info("Writing summaries and recording bad input in %s", out_dir)
    results = get_planned_results(filter_readable(triaged), tasks)
    output, _ = run_concurrently(
        data.spark,
        lambda: _publish(results, labelled_scans, data.url_counts, out_dir, database),
        lambda: _record_bad_input(data, labelled_scans, quarantined, out_dir),
    )
    digests_table = StoredTable(
        data.spark, f"{out_dir}/input_digests", INPUT_DIGESTS_SCHEMA
    )
    digests_table.replace(digests, once=_get_output_version(data.spark, out_dir))
    return output


def _read_changed_scans(data: AuditData, out_dir: str) -> tuple[DataFrame, ...]:
    """Return all digests, changed scans' tasks and triaged reports, and all unreadable reports."""
    spark, reports = data.spark, data.own_reports
    digests_table = StoredTable(spark, f"{out_dir}/input_digests", INPUT_DIGESTS_SCHEMA)
    if not digests_table.has_write(_get_output_version(spark, out_dir)):
        digests, triaged = run_concurrently(
            spark,
            lambda: _compute_input_digests(data, reports),
            lambda: materialize_and_check_version(
                deduplicate_reports(triage_reports(reports))
            ),
        )
        return digests, data.task_files, triaged, filter_unreadable(triaged)

    digests, _ = run_concurrently(
        spark,
        lambda: _compute_input_digests(data, reports),
        lambda: check_version(reports),
    )
    changed = materialize(
        digests.join(digests_table.read(), digests.columns, "left_anti")
    )
    unchanged = digests.join(changed, "scan_id", "left_anti")
    triaged = materialize(
        deduplicate_reports(
            triage_reports(prefilter_by_id(reports, changed, "scan_id"))
        )
    )
    old_quarantine = StoredTable(
        spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA
    ).read()
    new_quarantine = lookup_join(
        filter_unreadable(triaged), changed, ["scan_id"], "left_semi"
    )
    quarantined = new_quarantine.unionByName(
        lookup_join(old_quarantine, unchanged, ["scan_id"], "left_semi")
    )
    return (
        digests,
        prefilter_by_id(data.task_files, changed, "scan_id"),
        triaged,
        quarantined,
    )


def _compute_input_digests(data: AuditData, reports: DataFrame) -> DataFrame:
    """Compute a digest per scan in `data` by summing the hashes of its tasks and full raw reports."""

    def hash_rows(df: DataFrame, *cols: Column | str) -> DataFrame:
        return df.select(
            "scan_id", F.xxhash64(*cols).cast("decimal(20, 0)").alias("hash")
        )

    task_hashes = hash_rows(data.task_files, "report_path", "pos")
    report_hashes = hash_rows(
        reports, F.lit(version_key(data.spark)), *_REPORT_DIGEST_COLUMNS
    )
    digests = (
        task_hashes.union(report_hashes)
        .groupBy("scan_id")
        .agg(F.sum("hash").alias("digest"))
    )
    return materialize(digests.join(data.scans, "scan_id", "left_semi"))


def _get_output_version(spark: SparkSession, out_dir: str) -> str:
    """Return the version tag that invalidates the digests if an interrupted run changed outputs."""
    schemas = {"summaries": SUMMARIES_SCHEMA, "quarantine": QUARANTINE_SCHEMA}
    tables = (
        StoredTable(spark, f"{out_dir}/{name}", schema)
        for name, schema in schemas.items()
    )
    return "_".join(str(table.last_number()) for table in tables)


def _publish(
    results: DataFrame,
    labelled_scans: DataFrame,
    url_counts: DataFrame,
    out_dir: str,
    database: SqlTable | None,
) -> ScanOutput:
    spark = results.sparkSession
    summaries = KeyedTable(spark, f"{out_dir}/summaries", SUMMARIES_SCHEMA, ["scan_id"])
    ledger = KeyedTable(spark, f"{out_dir}/ledger", LEDGER_SCHEMA, ["scan_id"])
    summary = _upsert_summaries(results, summaries, labelled_scans)
    old_entries = ledger.read_keys_of(labelled_scans)
    unpublished = lookup_join(
        summary, old_entries, ["scan_id", "revision"], "left_anti"
    )
    if ledger.is_new() or not unpublished.isEmpty():
        write_summary_csv(unpublished, labelled_scans, f"{out_dir}/csv")
    if database:
        database.update_scans(summary)
    entries = _build_ledger(labelled_scans, url_counts, summary)
    return ScanOutput(summary, _upsert_ledger(entries, old_entries, ledger))


def _upsert_summaries(
    results: DataFrame, summaries: KeyedTable, target_scans: DataFrame
) -> DataFrame:
    """Upsert summaries for scans whose result count grew, and return those of all `target_scans`."""
    order_cols = [*TASK_ORDER, "report_id"]
    if summaries.is_new():
        summaries.replace_keys(
            build_summary_table(results, order_cols).withColumn("revision", F.lit(1))
        )
        return summaries.read()
    results = materialize(results)
    new_revisions, revised_count = materialize_with_metric(
        results.groupBy("scan_id")
        .count()
        .join(
            _get_published_stats(summaries.read_keys_of(target_scans)),
            "scan_id",
            "left",
        )
        .filter(F.col("count") > F.zeroifnull("results"))
        .select("scan_id", (F.zeroifnull("revision") + 1).alias("revision")),
        F.count("*"),
    )
    if revised_count:
        revised = build_summary_table(
            lookup_join(results, new_revisions, ["scan_id"], "left_semi"), order_cols
        )
        summaries.replace_keys(
            lookup_join(revised, new_revisions, ["scan_id"], "inner")
        )
    return summaries.read_keys_of(target_scans)


def _get_published_stats(summary: DataFrame) -> DataFrame:
    result_count = (F.count("*") - len(MODES)).alias("results")
    return summary.groupBy("scan_id").agg(
        result_count, F.max("revision").alias("revision")
    )


def _record_bad_input(
    data: AuditData, validated: DataFrame, quarantined: DataFrame, out_dir: str
) -> None:
    save(scans.filter_rejected(validated), f"{out_dir}/rejected_scans")
    save(quarantined.join(data.scans, "scan_id", "left_semi"), f"{out_dir}/quarantine")
    if data.covers(scans.SITEMAP):
        write_discovery_results(data, out_dir)
    _warn_on_fallbacks(data)


def _warn_on_fallbacks(data: AuditData) -> None:
    if data.covers(scans.SITEMAP):
        [affected_scans] = data.fallbacks.agg(
            problems.summarize_affected_scans(F.lit(True))
        ).first()
        problems.log_scan_warning(problems.SITEMAP_FALLBACK, *affected_scans)


def _build_ledger(
    labelled_scans: DataFrame, url_counts: DataFrame, summary: DataFrame
) -> DataFrame:
    mode_count = F.when(F.col("disable_mobile"), 1).otherwise(len(MODES))
    task_count = F.col("urls") * F.greatest("runs_per_url", F.lit(0)) * mode_count
    has_results = F.col("results") > 0
    outcome = F.coalesce(
        "rejection", F.when(has_results, "written").otherwise(problems.NO_RESULTS)
    )
    return (
        labelled_scans.join(url_counts, "scan_id")
        .join(_get_published_stats(summary), "scan_id", "left")
        .fillna(0, ["results", "revision"])
        .select(
            "scan_id",
            "source",
            outcome.alias("outcome"),
            "urls",
            task_count.alias("tasks"),
            "results",
            F.when(has_results, F.col("summary_path")).alias("summary_path"),
            "discovered",
            "revision",
        )
    )


def _upsert_ledger(
    entries: DataFrame, before: DataFrame, ledger: KeyedTable
) -> DataFrame:
    """Upsert the ledger entries that differ from `before`, log totals and return all entries."""
    entry = F.struct(*ledger.columns)
    joined = entries.join(
        before.select("scan_id", entry.alias("before")), "scan_id", "left"
    )
    is_revised = F.col("revision") > F.zeroifnull("before.revision")
    sum_cols = [
        F.col("discovered"),
        F.col("urls"),
        F.when(is_revised, F.col("results")),
    ]
    scan_metrics = [
        F.count_if(is_revised),
        problems.summarize_affected_scans(F.col("outcome") == problems.NO_RESULTS),
    ]
    metrics = F.struct(*(F.zeroifnull(F.sum(col)) for col in sum_cols), *scan_metrics)

    def upsert_changed(df: DataFrame) -> DataFrame:
        if ledger.is_new():
            ledger.replace_keys(df)
            return ledger.read()
        df = materialize(df)
        changed = df.filter(~entry.eqNullSafe(F.col("before")))
        if not changed.isEmpty():
            ledger.replace_keys(changed)
        return df.drop("before")

    stored, (discovered, selected, saved, revised, empty_scans) = (
        materialize_with_metric(joined, metrics, upsert_changed)
    )
    log.info("Discovered %d URLs, of which the caps kept %d", discovered, selected)
    log.info("Saved %d results in %d new or changed summaries", saved, revised)
    problems.log_scan_warning(problems.NO_RESULTS, *empty_scans)
    return stored

"""Report each scan's errors and warnings as DataFrame rows and job log messages."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.operators import scans
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.outcomes import get_planned_results
from sitegauge.operators.reports import filter_readable, filter_unreadable

log = logging.getLogger(__name__)

NO_RESULTS = "no_results"
SITEMAP_FALLBACK = "sitemap_fallback"

# All other events are errors.
WARNING_EVENTS = ("robots_failed", SITEMAP_FALLBACK, "no_version", NO_RESULTS)

_MESSAGES = {
    NO_RESULTS: "No audit succeeded in %d scan(s), such as %d, so they get no summary.",
    SITEMAP_FALLBACK: "No sitemap is named for %d scan(s), such as %d. Trying the usual paths.",
}


def find_scan_problems(
    validated_scans: DataFrame,
    fallbacks: DataFrame,
    fetch_errors: DataFrame,
    tasks: DataFrame,
    triaged: DataFrame,
    failures: DataFrame,
) -> DataFrame:
    """Return (scan_id, event, subject, level, occurrences) for every scan that had a problem.

    Rejected scans report only their rejection. Accepted scans report problems with their fetches,
    audits and reports, whether planned or not. `triaged` must already be deduplicated by report.
    """
    accepted = scans.filter_accepted(validated_scans).select("scan_id")
    results = filter_readable(triaged)
    failure_event = F.when(F.col("exit_code").isNull(), "audit_timeout").otherwise(
        "audit_failed"
    )
    scans_with_results = (
        get_planned_results(results, tasks).select("scan_id").distinct()
    )
    event_dfs = [
        _to_problem_events(fetch_errors, F.concat("role", F.lit("_failed")), "url"),
        _to_problem_events(fallbacks, SITEMAP_FALLBACK),
        _to_problem_events(
            failures.drop("stderr").dropDuplicates(), failure_event, "url"
        ),
        _to_problem_events(
            filter_unreadable(triaged), "unreadable_report", "report_path"
        ),
        _to_problem_events(
            results.filter(F.col("auditor_version") == ""), "no_version"
        ),
        _to_problem_events(
            accepted.join(scans_with_results, "scan_id", "left_anti"), NO_RESULTS
        ),
    ]
    counts = (
        reduce(DataFrame.union, event_dfs)
        .groupBy("scan_id", "event", "subject")
        .count()
    )
    rejections = _to_problem_events(
        scans.filter_rejected(validated_scans), F.col("rejection")
    ).withColumn("count", F.lit(1))
    level = (
        F.when(F.col("event").isin(*WARNING_EVENTS), "WARNING")
        .otherwise("ERROR")
        .alias("level")
    )
    return (
        lookup_join(counts, accepted, ["scan_id"], "left_semi")
        .union(rejections)
        .select(
            "scan_id", "event", "subject", level, F.col("count").alias("occurrences")
        )
    )


def summarize_affected_scans(condition: Column) -> Column:
    """Aggregate the count and lowest `scan_id` of matching rows, for `log_scan_warning`."""
    return F.struct(F.count_if(condition), F.min(F.when(condition, F.col("scan_id"))))


def log_scan_warning(event: str, count: int, example_scan_id: int | None) -> None:
    """Log one warning for all `count` scans that had `NO_RESULTS` or `SITEMAP_FALLBACK`."""
    if count:
        log.warning(_MESSAGES[event], count, example_scan_id)


def _to_problem_events(
    df: DataFrame, event: Column | str, subject_col: str | None = None
) -> DataFrame:
    subject = F.col(subject_col) if subject_col else F.lit("")
    return df.select("scan_id", F.lit(event).alias("event"), subject.alias("subject"))

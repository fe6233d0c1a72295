"""Audit planning: page selection, duration estimates and site coverage of the previous plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.functions.urls import page_key, section
from sitegauge.metrics import MODES
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.reports import flatten_reports, with_fetched_at
from sitegauge.operators.sitemaps import with_modified_on

# The auditor's default timeout per audit and its pause after each audit, in seconds.
TIME_LIMIT_SECONDS = 120
PAUSE_SECONDS = 2


def find_pages_due_for_audit(page_entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Find sitemap pages that were "never_audited" or have "changed" since their last audit.

    `page_entries` comes from `extract_page_urls`. Both inputs are unioned and aggregated once.
    """
    dated_entries = with_modified_on(page_entries)
    sitemap_pages = dated_entries.select(
        "url", "modified_on", F.lit(True).alias("listed")
    )
    audited_pages = with_fetched_at(
        flatten_reports(reports, ["requested_url", "fetch_time"])
    ).select(
        F.col("requested_url").alias("url"), F.to_date("fetched_at").alias("audited_on")
    )
    reason = F.when(F.col("audited_on").isNull(), "never_audited").when(
        F.col("modified_on") > F.col("audited_on"), "changed"
    )
    return (
        sitemap_pages.unionByName(audited_pages, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("listed", "modified_on", "audited_on")
            )
        )
        .filter(F.col("listed") & reason.isNotNull())
        .select("url", reason.alias("reason"), "modified_on", "audited_on")
    )


def find_duplicate_pages(selected_urls: DataFrame) -> DataFrame:
    """Find pages that appear more than once in a scan's work list after URL normalization."""
    return (
        selected_urls.groupBy("scan_id", page_key("url").alias("page_key"))
        .agg(
            F.count("*").alias("listed"),
            F.count_distinct("url").alias("spellings"),
            F.min_by("url", "pos").alias("first_url"),
        )
        .filter(F.col("listed") > 1)
    )


def sample_sections(
    scan_pages: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` (scan_id, url) rows from each site section.

    Pages are ordered by a seeded hash, so the sample does not depend on input row order.
    `weight` is the number of pages that each sampled page represents.
    """
    group_keys = ["scan_id", "section"]
    pages = scan_pages.select("scan_id", section("url").alias("section"), "url")
    section_sizes = pages.groupBy(*group_keys).agg(F.count("*").alias("section_pages"))
    # Spark applies the row_number filter in each task before the shuffle (WindowGroupLimit).
    sample_window = Window.partitionBy(*group_keys).orderBy(
        F.xxhash64(F.lit(seed), "scan_id", "url"), "url"
    )
    weight = F.col("section_pages") / F.least("section_pages", F.lit(sample_size))
    return (
        pages.withColumn("draw_no", F.row_number().over(sample_window))
        .filter(F.col("draw_no") <= sample_size)
        .join(section_sizes, group_keys)
        .select(*group_keys, "draw_no", "url", "section_pages", weight.alias("weight"))
    )


def compute_audit_coverage(
    scan_bases: DataFrame, pages: DataFrame, progress: DataFrame
) -> DataFrame:
    """Compute the funnel from discovered `pages` to fully tested pages per (scan_id, base).

    `progress` comes from `outcomes.compute_url_progress`. `scan_bases` must also include each
    scan's `max_urls`.
    """
    discovered_counts = pages.groupBy("base").agg(F.count("*").alias("discovered"))
    tested_counts = progress.groupBy("scan_id").agg(
        F.count_if(F.col("done_tasks") > 0).alias("tested"),
        F.count_if(F.col("done_tasks") == F.col("tasks")).alias("fully_tested"),
    )
    return (
        lookup_join(scan_bases, discovered_counts, ["base"])
        .join(tested_counts, "scan_id", "left")
        .fillna(0)
        .select(
            "scan_id",
            "discovered",
            F.least("discovered", "max_urls").alias("selected"),
            "tested",
            "fully_tested",
            F.try_divide("tested", "discovered").alias("coverage"),
        )
    )


def add_expected_duration(
    tasks: DataFrame,
    results: DataFrame,
    time_limit: float = TIME_LIMIT_SECONDS,
    cut_off: bool = False,
) -> DataFrame:
    """Add `expected_seconds` (including the pause) and `is_known` (has timing history) to tasks.

    The estimate is the mean duration for the page and mode, falling back to the mode's overall
    mean and then to `time_limit`. With `cut_off`, it is capped at `time_limit` before the pause.
    """
    timings = materialize(
        results.filter((F.col("timing_total") > 0) & F.col("mode").isin(*MODES))
        .groupBy(F.col("requested_url").alias("url"), "mode")
        .agg(
            F.count("*").alias("audits"),
            (F.sum("timing_total") / 1000).alias("seconds"),
        )
    )
    mode_means = timings.groupBy("mode").agg(
        (F.sum("seconds") / F.sum("audits")).alias("usual")
    )
    expected_duration = F.coalesce(
        F.col("seconds") / F.col("audits"), "usual", F.lit(time_limit)
    )
    if cut_off:
        expected_duration = F.least(expected_duration, F.lit(time_limit))
    return (
        lookup_join(tasks, timings, ["url", "mode"])
        .join(
            F.broadcast(mode_means), "mode", "left"
        )  # At most two rows, one per mode.
        .select(
            *tasks.columns,
            (expected_duration + PAUSE_SECONDS).alias("expected_seconds"),
            F.col("audits").isNotNull().alias("is_known"),
        )
    )


def estimate_scan_duration(
    tasks: DataFrame, results: DataFrame, time_limit: float = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Estimate the total audit time per scan, assuming tasks run sequentially."""
    return (
        add_expected_duration(tasks, results, time_limit)
        .groupBy("scan_id")
        .agg(
            F.count("*").alias("tasks"),
            F.count_if("is_known").alias("known_tasks"),
            F.sum("expected_seconds").alias("estimated_seconds"),
        )
    )

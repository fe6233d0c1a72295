"""Page-level performance across repeated runs, device modes and scans.

All functions expect `results` with one row per report, as returned by `flatten_unique_reports`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.functions.numbers import round_for_comparison
from sitegauge.metrics import DESKTOP, METRICS, MOBILE, MODES, SCORES
from sitegauge.operators.frames import aggregate_per_column
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.percentiles import exact_percentiles
from sitegauge.operators.reports import PAGE_KEY, filter_known_pages

SCAN_PAGE_KEY = ("scan_id", *PAGE_KEY)

# Performance score changes smaller than this are treated as noise.
SCORE_CHANGE_THRESHOLD = 0.1

# Standard upper bounds for "good" load performance, in each metric's display unit.
PERFORMANCE_BUDGETS = {
    "first_contentful_paint": 1.8,
    "largest_contentful_paint": 2.5,
    "interactive": 3.8,
    "speed_index": 3.4,
    "total_blocking_time": 200,
    "cumulative_layout_shift": 0.1,
}


def mean_for_mode(metric: str, mode: str) -> Column:
    """Return an aggregate expression for the mean of `metric` in one device mode."""
    return F.avg(F.when(F.col("mode") == mode, F.col(metric)))


def compute_run_statistics(results: DataFrame) -> DataFrame:
    """Compute count, mean, range and sample standard deviation per scan, page, mode and metric."""
    stats = aggregate_per_column(
        filter_known_pages(results).groupBy(*SCAN_PAGE_KEY),
        METRICS,
        "metric",
        lambda value: {
            "measurements": F.count(value),
            "mean_value": F.avg(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "stddev_value": F.stddev_samp(value),
        },
    )
    non_empty_stats = stats.filter(F.col("measurements") > 0)
    return non_empty_stats.withColumn(
        "stddev_value", round_for_comparison(F.col("stddev_value"))
    )


def select_median_runs(results: DataFrame) -> DataFrame:
    """Select the run with the (lower) median performance score per scan, page and mode."""
    scored = _filter_scored_results(results).select(
        *SCAN_PAGE_KEY, "report_id", "run_iteration", *METRICS
    )
    by_score = OrderedGroups(scored, SCAN_PAGE_KEY, ["performance_score", "report_id"])
    return (
        by_score.with_numbers("place", total="candidates")
        .rows.filter(F.col("place") == F.ceil(F.col("candidates") / 2))
        .select(*SCAN_PAGE_KEY, "candidates", "report_id", "run_iteration", *METRICS)
    )


def compare_device_modes(results: DataFrame) -> DataFrame:
    """Compare desktop and mobile means per scan and page. A positive gap means mobile is worse."""
    desktop_score, mobile_score = (
        mean_for_mode("performance_score", mode) for mode in MODES
    )
    desktop_lcp, mobile_lcp = (
        mean_for_mode("largest_contentful_paint", mode) for mode in MODES
    )
    return (
        filter_known_pages(results)
        .filter(F.col("mode").isin(DESKTOP, MOBILE))
        .groupBy("scan_id", "requested_url")
        .agg(
            desktop_score.alias("desktop_score"),
            mobile_score.alias("mobile_score"),
            round_for_comparison(desktop_score - mobile_score).alias("score_gap"),
            desktop_lcp.alias("desktop_lcp"),
            mobile_lcp.alias("mobile_lcp"),
            round_for_comparison(mobile_lcp - desktop_lcp).alias("lcp_gap"),
        )
    )


def compute_score_changes(results: DataFrame, scans: DataFrame) -> DataFrame:
    """Compare each page's mean performance score in a scan with the last scan that measured it.

    The `previous_*` columns and `score_drop` are null for a page's first measurement.
    """
    scores = (
        _filter_scored_results(results)
        .groupBy(*SCAN_PAGE_KEY)
        .agg(F.avg("performance_score").alias("score"))
    )
    score_history = scores.join(scans.select("scan_id", "started_at"), "scan_id")
    return (
        OrderedGroups(score_history, PAGE_KEY, ["started_at", "scan_id"])
        .with_previous("before", ["scan_id", "score"])
        .rows.select(
            *SCAN_PAGE_KEY,
            F.col("before.scan_id").alias("previous_scan_id"),
            F.col("before.score").alias("previous_score"),
            "score",
            round_for_comparison(F.col("before.score") - F.col("score")).alias(
                "score_drop"
            ),
        )
    )


def find_regressions(
    results: DataFrame, scans: DataFrame, min_drop: float = SCORE_CHANGE_THRESHOLD
) -> DataFrame:
    """Find pages whose mean performance fell by at least `min_drop` since last being measured."""
    return compute_score_changes(results, scans).filter(F.col("score_drop") >= min_drop)


def compare_matched_pages(
    results: DataFrame, scans: DataFrame, min_change: float = SCORE_CHANGE_THRESHOLD
) -> DataFrame:
    """Summarize performance changes of previously measured pages, per scan and mode.

    A scan's overall average also shifts when the set of audited pages changes. To avoid that bias,
    new pages are only counted, and all other pages have the same weight before and after.
    """
    score_drop = F.col("score_drop")
    return (
        compute_score_changes(results, scans)
        .groupBy("scan_id", "mode")
        .agg(
            F.count_if(score_drop.isNull()).alias("new_pages"),
            F.count(score_drop).alias("compared_pages"),
            F.count_if(score_drop <= -min_change).alias("better_pages"),
            F.count_if(score_drop >= min_change).alias("worse_pages"),
            F.avg("previous_score").alias("previous_score"),
            F.avg(F.when(score_drop.isNotNull(), F.col("score"))).alias("score"),
        )
    )


def summarize_budget_violations(
    results: DataFrame, budgets: Mapping[str, float] = PERFORMANCE_BUDGETS
) -> DataFrame:
    """Count pages whose mean exceeds the budget and report the worst, per scan, mode and metric."""
    page_means = aggregate_per_column(
        filter_known_pages(results).groupBy(*SCAN_PAGE_KEY),
        list(budgets),
        "metric",
        lambda value: {"value": F.avg(value)},
    )
    budget_map = F.map_from_arrays(
        F.lit(list(budgets)), F.lit(list(map(float, budgets.values())))
    )
    worst_page = F.max(F.struct("value", "requested_url"))
    return (
        page_means.filter(F.col("value").isNotNull())
        .withColumn("value", round_for_comparison(F.col("value")))
        .groupBy("scan_id", "mode", "metric")
        .agg(
            budget_map[F.col("metric")].alias("budget"),
            F.count("*").alias("pages"),
            F.count_if(F.col("value") > budget_map[F.col("metric")]).alias(
                "pages_over"
            ),
            worst_page["requested_url"].alias("worst_url"),
            worst_page["value"].alias("worst_value"),
        )
    )


def find_worst_pages(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` lowest-scoring pages per scan, mode and category."""
    scores = aggregate_per_column(
        filter_known_pages(results).groupBy(*SCAN_PAGE_KEY),
        SCORES,
        "category",
        lambda value: {
            "score": round_for_comparison(F.avg(value)),
            "measurements": F.count(value),
        },
    )
    # Spark applies the row_number filter in each task before the shuffle (WindowGroupLimit), so a
    # large scan is never shuffled in full to a single partition.
    rank_window = Window.partitionBy("scan_id", "mode", "category").orderBy(
        "score", "requested_url"
    )
    return (
        scores.filter(F.col("measurements") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .select(
            "scan_id",
            "mode",
            "category",
            "place",
            "requested_url",
            "score",
            "measurements",
        )
    )


def find_slow_outliers(
    results: DataFrame, min_excess: float = 5, min_results: int = 5
) -> DataFrame:
    """Find audits whose largest contentful paint is far above the median for their scan and mode.

    `excess` is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    group_keys = ["scan_id", "mode"]
    lcp = F.col("largest_contentful_paint")
    lcp_results = materialize(
        results.select("report_id", *group_keys, "requested_url", lcp).dropna()
    )
    medians = exact_percentiles(lcp_results, group_keys, lcp, {"median_lcp": 0.5})
    medians = materialize(
        medians.filter(F.col("measurements") >= min_results).drop("measurements")
    )
    residual = lcp - F.col("median_lcp")
    deviations = exact_percentiles(
        lcp_results.join(medians, group_keys),
        [*group_keys, "median_lcp"],
        F.abs(residual),
        {"deviation": 0.5},
    ).filter(round_for_comparison(F.col("deviation")) > 0)
    return (
        lookup_join(lcp_results, deviations, group_keys, "inner")
        .withColumn("excess", F.round(F.try_divide(residual, "deviation"), 6))
        .filter(F.col("excess") > min_excess)
        .select(*lcp_results.columns, "median_lcp", "deviation", "excess")
    )


def _filter_scored_results(results: DataFrame) -> DataFrame:
    return filter_known_pages(results).filter(F.col("performance_score").isNotNull())

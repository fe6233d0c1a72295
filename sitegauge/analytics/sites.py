"""Site-level analytics: trends, rankings, section rollups and percentiles.

Every function expects `results` to hold one row per report, as returned by
`flatten_unique_reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import materialize
from sitegauge.functions.numbers import round_for_comparison
from sitegauge.functions.urls import section
from sitegauge.metrics import (
    DISPLAY_METRICS,
    WILDCARD,
    GOOD_SCORE_THRESHOLD,
    POOR_SCORE_THRESHOLD,
    SCORES,
)
from sitegauge.operators.frames import aggregate_per_column, get_latest_per_key
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.percentiles import exact_percentiles
from sitegauge.operators.reports import (
    AUDIT_ORDER,
    PAGE_KEY,
    filter_known_pages,
    with_fetched_at,
    with_site,
)


def compute_weekly_trend(results: DataFrame) -> DataFrame:
    """Compute weekly mean performance per site and mode, its change and four-week rolling mean."""
    fetch_date = F.to_date("fetched_at")
    weekly_df = (
        with_site(with_fetched_at(results))
        .filter(F.col("performance_score").isNotNull())
        .groupBy(
            "site",
            "mode",
            F.date_sub(fetch_date, F.weekday(fetch_date)).alias("week_start"),
        )
        .agg(F.count("*").alias("results"), F.sum("performance_score").alias("total"))
        .filter(F.col("week_start").isNotNull())
    )
    # Each window partition has one row per calendar week, regardless of site size.
    week_window = Window.partitionBy("site", "mode").orderBy(F.unix_date("week_start"))
    rolling_window = week_window.rangeBetween(-21, 0)
    score = F.col("total") / F.col("results")
    rolling_mean = F.sum("total").over(rolling_window) / F.sum("results").over(
        rolling_window
    )
    return weekly_df.select(
        "site",
        "mode",
        "week_start",
        "results",
        score.alias("score"),
        round_for_comparison(score - F.lag(score).over(week_window)).alias(
            "score_change"
        ),
        rolling_mean.alias("four_week_score"),
    )


def rank_sites(results: DataFrame) -> DataFrame:
    """Rank sites by the mean of their pages' latest scores. Tied scores share a rank."""
    audits_df = with_fetched_at(filter_known_pages(results)).select(
        *PAGE_KEY, *AUDIT_ORDER, *SCORES
    )
    scores_df = aggregate_per_column(
        with_site(get_latest_per_key(audits_df, PAGE_KEY, AUDIT_ORDER)).groupBy(
            "site", "mode"
        ),
        SCORES,
        "category",
        lambda value: {
            "pages": F.count(value),
            "score": round_for_comparison(F.avg(value)),
        },
    )
    scores_df = materialize(scores_df.filter(F.col("pages") > 0))
    group_cols = ["mode", "category"]
    score_counts_df = scores_df.groupBy(*group_cols, "score").agg(
        F.count("*").alias("sites")
    )
    ranks_df = (
        OrderedGroups(
            score_counts_df.withColumn("best_first", -F.col("score")),
            group_cols,
            ["best_first"],
        )
        .with_running_sum("as_good", F.col("sites"))
        .rows.select(
            *group_cols, "score", (F.col("as_good") - F.col("sites") + 1).alias("place")
        )
    )
    return scores_df.join(ranks_df, [*group_cols, "score"]).select(
        *scores_df.columns, "place"
    )


def roll_up_sections(results: DataFrame) -> DataFrame:
    """Aggregate counts and mean scores per mode at three levels: "section", "site" and "all"."""
    grouping_sets = [["mode", "site", "section"], ["mode", "site"], ["mode"]]
    level = (
        F.when(F.col("site").isNull(), "all")
        .when(F.col("section").isNull(), "site")
        .otherwise("section")
    )
    return (
        with_site(results)
        .withColumn("section", section("requested_url"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("results"),
            F.count_if(F.col("performance_score") >= GOOD_SCORE_THRESHOLD).alias(
                "good"
            ),
            F.count_if(F.col("performance_score") < POOR_SCORE_THRESHOLD).alias("poor"),
            *(F.avg(name).alias(name) for name in SCORES),
        )
        .select(
            "mode",
            level.alias("level"),
            "site",
            "section",
            "results",
            "good",
            "poor",
            *SCORES,
        )
        .fillna(WILDCARD, ["site", "section"])
    )


def compute_metric_percentiles(results: DataFrame) -> DataFrame:
    """Compute the exact p50, p75 and p95 of each display metric, per site and mode."""
    metrics_df = with_site(results).unpivot(
        ["site", "mode"], list(DISPLAY_METRICS), "metric", "value"
    )
    percentiles = {"p50": 0.5, "p75": 0.75, "p95": 0.95}
    return exact_percentiles(
        metrics_df, ["site", "mode", "metric"], F.col("value"), percentiles
    )

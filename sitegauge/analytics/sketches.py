"""Approximate aggregates from mergeable sketches, for benchmarks over the full audit history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.times import format_year_month
from sitegauge.metrics import WILDCARD, METRICS
from sitegauge.operators.frames import aggregate_per_column
from sitegauge.operators.reports import filter_known_pages, with_site

ALL_TIME = "all"
PERCENTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}

# 2^14 registers give a standard error of 0.8% and use at most 16 KB, far less for a small site.
_SKETCH_PRECISION_BITS = 14


def estimate_period_percentiles(
    results: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of each metric per mode, by arrival month and for all time."""
    accuracy = round(1 / rank_error)
    periods = F.explode(F.array(format_year_month("arrived_at"), F.lit(ALL_TIME)))
    stats_df = aggregate_per_column(
        results.withColumn("period", periods).groupBy("period", "mode"),
        METRICS,
        "metric",
        lambda value: {
            "measurements": F.count(value),
            "estimates": F.percentile_approx(
                value, list(PERCENTILES.values()), accuracy
            ),
        },
    )
    percentile_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return (
        stats_df.filter(F.col("measurements") > 0)
        .withColumns(percentile_cols)
        .drop("estimates")
    )


def page_sketches(results: DataFrame) -> DataFrame:
    """Return the result count and a HyperLogLog sketch of page URLs per site and arrival month."""
    sketch = F.hll_sketch_agg("requested_url", _SKETCH_PRECISION_BITS)
    return (
        with_site(filter_known_pages(results))
        .groupBy("site", format_year_month("arrived_at").alias("period"))
        .agg(F.count("*").alias("results"), sketch.alias("sketch"))
    )


def estimate_distinct_pages(sketches: DataFrame) -> DataFrame:
    """Merge `page_sketches` output to estimate distinct pages per site and month, with totals."""
    distinct_pages = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("site", "period")
        .agg(F.sum("results").alias("results"), distinct_pages.alias("pages"))
        .fillna({"site": WILDCARD, "period": ALL_TIME})
    )

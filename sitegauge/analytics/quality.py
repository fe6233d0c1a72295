"""Data quality checks for extracted metrics across report formats and auditor versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.numbers import round_for_comparison
from sitegauge.functions.report_json import JsonField
from sitegauge.metrics import DISPLAY_METRICS, METRICS, audit_id
from sitegauge.operators.frames import aggregate_per_column
from sitegauge.operators.reports import (
    PAGE_KEY,
    display_text_field,
    flatten_reports,
    filter_known_pages,
)

# Maps each display metric to (raw units per display unit, smallest display step).
_DISPLAY_SCALES = {
    **dict.fromkeys(DISPLAY_METRICS, (1000, 0.1)),
    "total_blocking_time": (1, 10.0),
    "cumulative_layout_shift": (1, 0.001),
}


def profile_completeness(results: DataFrame) -> DataFrame:
    """Compute null counts, zero counts and value ranges per auditor version, mode and metric."""
    return aggregate_per_column(
        results.groupBy("auditor_version", "mode"),
        METRICS,
        "metric",
        lambda value: {
            "results": F.count("*"),
            "missing": F.count("*") - F.count(value),
            "zeros": F.count_if(value == 0),
            "min_value": F.min(value),
            "max_value": F.max(value),
        },
    )


def find_display_value_mismatches(reports: DataFrame) -> DataFrame:
    """Find display values that do not parse to within one display step of the raw numeric value."""
    fields, metric_structs = {}, []
    for metric, (scale, step) in _DISPLAY_SCALES.items():
        fields[f"{metric}_text"] = display_text_field(metric)
        raw_value_path = ("audits", audit_id(metric), "numericValue")
        fields[f"{metric}_raw"] = JsonField(raw_value_path, json_type="double")
        metric_structs.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.col(f"{metric}_text").alias("display_value"),
                F.col(metric).alias("parsed"),
                (F.col(f"{metric}_raw") / scale).alias("expected"),
                F.lit(step).alias("step"),
            )
        )
    abs_error = F.abs(F.col("parsed") - F.col("expected"))
    # Compare the unrounded error first: it is much cheaper and short-circuits for nearly all rows.
    exceeds_tolerance = (abs_error > F.col("step")) & (
        round_for_comparison(abs_error) > F.col("step")
    )
    return (
        flatten_reports(reports, DISPLAY_METRICS, **fields)
        .select("report_id", F.inline(F.array(*metric_structs)))
        .filter(
            F.col("expected").isNotNull()
            & (F.col("parsed").isNull() | exceeds_tolerance)
        )
        .drop("step")
        .distinct()
    )


def compare_auditor_versions(results: DataFrame) -> DataFrame:
    """Compare mean performance for each pair of auditor versions, on the pages both measured.

    Pages measured by the same set of versions are pre-aggregated into a cohort. The self-join runs
    on those aggregates, so its cost depends on the number of versions rather than pages.
    """
    version_scores = F.sort_array(F.collect_list(F.struct("version", "score")))
    cohorts = (
        filter_known_pages(results)
        .filter(
            F.col("performance_score").isNotNull() & (F.col("auditor_version") != "")
        )
        .groupBy(*PAGE_KEY, F.col("auditor_version").alias("version"))
        .agg(F.avg("performance_score").alias("score"))
        .groupBy(*PAGE_KEY)
        .agg(version_scores.alias("versions"))
        .withColumn("cohort", F.sha2(F.to_json("versions.version"), 256))
        .select("mode", "cohort", F.inline("versions"))
        .groupBy("mode", "cohort", "version")
        .agg(F.count("*").alias("pages"), F.sum("score").alias("total"))
    )
    cohorts_a = cohorts.withColumnsRenamed({"version": "version_a", "total": "total_a"})
    cohorts_b = cohorts.withColumnsRenamed({"version": "version_b", "total": "total_b"})
    score_a, score_b = (
        F.sum(total_col) / F.sum("pages") for total_col in ("total_a", "total_b")
    )
    return (
        cohorts_a.join(cohorts_b, ["mode", "cohort", "pages"])
        .filter(F.col("version_a") < F.col("version_b"))
        .groupBy("mode", "version_a", "version_b")
        .agg(
            F.sum("pages").alias("pages"),
            score_a.alias("score_a"),
            score_b.alias("score_b"),
            round_for_comparison(score_b - score_a).alias("score_shift"),
        )
    )

"""The change history (SCD Type 2) of each page's accessibility, best-practice and SEO scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize, materialize_with_metric
from sitegauge.metrics import result_schema_ddl
from sitegauge.operators.joins import lookup_join
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.reports import (
    AUDIT_ORDER,
    PAGE_KEY,
    flatten_reports,
    filter_known_pages,
    with_fetched_at,
)
from sitegauge.session import run_concurrently
from sitegauge.stores.keyed import KeyedTable, salted_site_key

# Performance is excluded: it fluctuates between runs, while these scores change with the page.
TRACKED_SCORES = ("accessibility_score", "best_practices_score", "seo_score")

# Up to this ratio of stored to new results, a full recompute is cheaper than finding resume points.
_MAX_RESULTS_TO_RECOMPUTE = 2


def build_score_versions(segments: DataFrame) -> DataFrame:
    """Collapse a page's consecutive results with equal tracked scores into one row per version.

    Each input segment covers `results` results and ends at `last`. Its `versions_before` counts
    earlier versions absent from the input. A version is valid until the next one's first result.
    """
    starts_version = (~F.struct(*TRACKED_SCORES).eqNullSafe(F.col("before"))).cast(
        "int"
    )
    numbered_segments = (
        OrderedGroups(segments, PAGE_KEY, AUDIT_ORDER)
        .with_previous("before", TRACKED_SCORES)
        .with_running_sum("own", starts_version + F.col("versions_before"))
        .rows
    )
    # A version's first result is also grouped with the previous version to set its `valid_to`.
    is_own_version = F.col("version_no") == F.col("own")
    version_numbers = F.sequence(F.col("own") - starts_version, "own")
    return (
        numbered_segments.withColumn("version_no", F.explode(version_numbers))
        .groupBy(*PAGE_KEY, "version_no")
        .agg(
            *(
                F.min(F.when(is_own_version, F.col(name))).alias(name)
                for name in TRACKED_SCORES
            ),
            F.min("fetched_at").alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.sum(F.when(is_own_version, F.col("results"))).alias("results"),
            F.min(_audit_order_key()).alias("first"),
            F.max(F.when(is_own_version, F.col("last"))).alias("last"),
        )
        .filter(F.col("results").isNotNull())
    )


class ScoreHistory:
    """Score versions per page and mode, each with its validity period.

    A merge resumes from the version preceding a page's earliest new result and leaves older
    versions unchanged. A late-arriving result can split that version, and the version row alone
    cannot determine the split. Observations are therefore stored too, and replayed in that case.
    """

    OBSERVATIONS = f"""
        requested_url string, mode string, fetched_at timestamp_ntz, report_id bigint,
        {result_schema_ddl(TRACKED_SCORES)}"""
    _PLACE = "struct<fetched_at: timestamp_ntz, report_id: bigint>"
    VERSIONS = f"""
        requested_url string, mode string, version_no int, {result_schema_ddl(TRACKED_SCORES)},
        valid_from timestamp_ntz, valid_to timestamp_ntz, results bigint,
        first {_PLACE}, last {_PLACE}"""

    def __init__(self, spark: SparkSession, path: str):
        bucket_key = salted_site_key("requested_url")
        version_key = [*PAGE_KEY, "version_no"]
        self._observations = KeyedTable(
            spark,
            f"{path}/observations",
            self.OBSERVATIONS,
            PAGE_KEY,
            bucket_key,
            append_only=True,
        )
        self._versions = KeyedTable(
            spark, f"{path}/versions", self.VERSIONS, version_key, bucket_key
        )

    def merge(self, reports: DataFrame) -> None:
        """Merge the reports that have a valid fetch time and all tracked scores."""
        results = flatten_reports(
            reports, ["requested_url", "fetch_time", *TRACKED_SCORES]
        )
        timestamped_results = with_fetched_at(filter_known_pages(results))
        batch = materialize(
            timestamped_results.select(*self._observations.columns).distinct()
        ).dropna()
        stored_results = self._observations.read_keys_of(batch)
        (new_results, new_count), stored_count = run_concurrently(
            reports.sparkSession,
            lambda: materialize_with_metric(
                batch.join(stored_results, "report_id", "left_anti"), F.count("*")
            ),
            stored_results.count,
        )
        if not new_count:
            return
        if stored_count <= _MAX_RESULTS_TO_RECOMPUTE * new_count:
            segments = _results_to_segments(stored_results.unionByName(new_results))
        else:
            segments = _get_segments_to_recompute(
                new_results, stored_results, self._versions.read_keys_of(new_results)
            )
        # Adding results never reduces the version count, so no stored version needs deleting.
        self._versions.replace_keys(build_score_versions(segments))
        # Write observations last so that an interrupted batch is still treated as new on retry.
        self._observations.append(new_results)

    def read(self) -> DataFrame:
        """Return all versions. A page's current version has a null `valid_to`."""
        return self._versions.read().drop("first", "last")


def _get_segments_to_recompute(
    new_results: DataFrame, stored_results: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each affected page's unchanged segment to resume from, plus all later results.

    That segment comes from the last version starting before the page's earliest new result. It is
    the whole version if it also ends before that result, and otherwise only its first result.
    """
    earliest_new = new_results.groupBy(*PAGE_KEY).agg(
        F.min(_audit_order_key()).alias("earliest")
    )
    ends_before_new = F.col("last") < F.col("earliest")
    unchanged_segment = F.struct(
        (F.col("version_no") - 1).alias("versions_before"),
        *(F.col("first")[name].alias(name) for name in AUDIT_ORDER),
        *TRACKED_SCORES,
        F.when(ends_before_new, F.col("results")).otherwise(1).alias("results"),
        F.when(ends_before_new, F.col("last")).otherwise(F.col("first")).alias("last"),
    )
    resume_points = materialize(
        earliest_new.join(versions, list(PAGE_KEY), "left")
        .groupBy(*PAGE_KEY)
        .agg(
            F.max(F.when(F.col("first") < F.col("earliest"), unchanged_segment)).alias(
                "firm"
            )
        )
    )
    needs_replay = F.col("firm").isNull() | (_audit_order_key() > F.col("firm.last"))
    replayed_results = (
        lookup_join(stored_results, resume_points, PAGE_KEY, "inner")
        .filter(needs_replay)
        .drop("firm")
    )
    initial_segments = resume_points.filter(F.col("firm").isNotNull()).select(
        *PAGE_KEY, "firm.*"
    )
    return _results_to_segments(replayed_results.unionByName(new_results)).unionByName(
        initial_segments
    )


def _results_to_segments(results: DataFrame) -> DataFrame:
    segment_columns = {
        "versions_before": F.lit(0),
        "results": F.lit(1),
        "last": _audit_order_key(),
    }
    return results.withColumns(segment_columns)


def _audit_order_key() -> Column:
    return F.struct(*AUDIT_ORDER)

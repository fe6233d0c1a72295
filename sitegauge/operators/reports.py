"""Parse raw JSON audit reports into flat, typed results.

`columns` selects the result columns to extract (all by default); selecting fewer is faster.
`details` are additional fields extracted in the same parse. Other input columns pass through, and
the transformations also support streaming DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric
from sitegauge.functions import report_json
from sitegauge.functions.numbers import decimal_number, display_number
from sitegauge.functions.report_json import DOCUMENT_COLUMN, JSON_COLUMN, JsonField
from sitegauge.functions.times import iso_instant
from sitegauge.functions.urls import site
from sitegauge.metrics import DISPLAY_METRICS, REPORT_FIELDS, audit_id
from sitegauge.operators.frames import deduplicate_by_key, with_pinned_column

log = logging.getLogger(__name__)

# Auditors store their version under different JSON keys. This Spark config sets the key to read.
VERSION_KEY_SETTING = "spark.sitegauge.versionKey"

# A page is measured separately for each device mode.
PAGE_KEY = ("requested_url", "mode")

# Sort key from oldest audit to newest. Results without a valid timestamp sort first.
AUDIT_ORDER = ("fetched_at", "report_id")

QUARANTINE_SCHEMA = """
    report_id bigint, scan_id bigint, report_path string, reason string, report_json string"""


def flatten_reports(
    reports: DataFrame, columns: Sequence[str] = REPORT_FIELDS, **details: JsonField
) -> DataFrame:
    """Return one flattened result for each row whose `report_json` is a JSON object."""
    fields = _result_fields(reports, columns) | details
    return (
        _parse_reports(reports, fields)
        .filter(report_json.is_json_object())
        .withColumns({name: field.column for name, field in fields.items()})
        .drop(DOCUMENT_COLUMN, JSON_COLUMN)
    )


def flatten_unique_reports(
    reports: DataFrame, columns: Sequence[str] = REPORT_FIELDS, **details: JsonField
) -> DataFrame:
    """Apply `flatten_reports` and deduplicate by `report_id`.

    Deduplication runs after parsing, so only the extracted fields are shuffled, not the raw JSON.
    """
    return deduplicate_reports(flatten_reports(reports, columns, **details))


def deduplicate_reports(
    parsed: DataFrame, key_col: str = "report_id", may_be_skewed: bool = True
) -> DataFrame:
    """Keep one row per `key_col` value, using `deduplicate_by_key`."""
    fields = [name for name in REPORT_FIELDS if name in parsed.columns]
    if not fields:
        return deduplicate_by_key(parsed, [key_col], may_be_skewed)
    # Aggregating one struct is much faster than aggregating many separate columns.
    packed = parsed.withColumn("packed", F.struct(*fields)).drop(*fields)
    deduplicated = deduplicate_by_key(packed, [key_col], may_be_skewed)
    return deduplicated.select("*", "packed.*").select(*parsed.columns)


def triage_reports(
    reports: DataFrame, columns: Sequence[str] = REPORT_FIELDS, **details: JsonField
) -> DataFrame:
    """Flatten readable reports and classify unreadable ones in a single parse.

    Unreadable reports get a `reason` and keep their `report_json`; both are null for readable
    ones. Split the output with `filter_readable` and `filter_unreadable`.
    """
    fields = _result_fields(reports, columns) | details
    text = F.col(JSON_COLUMN)
    reason = (
        F.when(report_json.is_json_object(), None)
        .when(text.isNull() | text.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(report_json.is_json(), "not_object")
        .otherwise("invalid_json")
    )
    return (
        _parse_reports(reports, fields)
        .withColumns(
            {name: field.column for name, field in fields.items()} | {"reason": reason}
        )
        .withColumn(JSON_COLUMN, F.when(F.col("reason").isNotNull(), text))
        .drop(DOCUMENT_COLUMN)
    )


def filter_readable(triaged: DataFrame) -> DataFrame:
    """Return the successfully parsed results from triaged reports."""
    return triaged.filter(F.col("reason").isNull()).drop("reason", JSON_COLUMN)


def filter_unreadable(triaged: DataFrame) -> DataFrame:
    """Return quarantine records (identifiers, reason and raw JSON) for unreadable reports."""
    rejected = triaged.filter(F.col("reason").isNotNull())
    return rejected.select("report_id", "scan_id", "report_path", "reason", JSON_COLUMN)


def quarantine_reports(reports: DataFrame) -> DataFrame:
    """Return deduplicated unreadable reports.

    `reason` is "empty", "not_object" or "invalid_json".
    """
    return deduplicate_reports(filter_unreadable(triage_reports(reports, [])))


def filter_known_pages(results: DataFrame) -> DataFrame:
    """Return the results with a non-empty `requested_url`."""
    return results.filter(F.col("requested_url") != "")


def with_fetched_at(results: DataFrame) -> DataFrame:
    """Add `fetched_at`, the audit timestamp, or null if `fetch_time` is not a valid instant."""
    return results.withColumn("fetched_at", iso_instant("fetch_time"))


def with_site(results: DataFrame) -> DataFrame:
    """Add `site`, the host of the requested page."""
    return results.withColumn("site", site("requested_url"))


def display_text_field(metric: str) -> JsonField:
    """Return the field for a metric's display text, such as "1,230 ms" (empty if absent)."""
    return JsonField(("audits", audit_id(metric), "displayValue"), _null_to_empty)


def version_key(spark: SparkSession) -> str:
    """Return the JSON key for the auditor version, as configured in this session."""
    return spark.conf.get(VERSION_KEY_SETTING, "auditorVersion")


def materialize_and_check_version(parsed: DataFrame) -> DataFrame:
    """Materialize parsed reports, and warn if there are some but none has an `auditor_version`."""
    materialized, has_version = materialize_with_metric(
        parsed, F.max(F.col("auditor_version") != "")
    )
    if has_version is False:
        _warn_missing_version_key(parsed.sparkSession)
    return materialized


def check_version(reports: DataFrame) -> bool:
    """Return whether any report is readable, and warn if some are but none has a version.

    Accepts raw or flattened reports. The check short-circuits at the first version found.
    """
    results = candidates = reports
    if "auditor_version" not in reports.columns:
        prefiltered = reports.filter(
            F.col(JSON_COLUMN).contains(version_key(reports.sparkSession))
        )
        results, candidates = (
            flatten_reports(df, ["auditor_version"]) for df in (reports, prefiltered)
        )
    if candidates.filter(F.col("auditor_version") != "").isEmpty():
        if results.isEmpty():
            return False
        _warn_missing_version_key(reports.sparkSession)
    return True


def _warn_missing_version_key(spark: SparkSession) -> None:
    key = version_key(spark)
    log.warning(
        "No report has the key %r. Name the auditor's own with --version-key.", key
    )


def _parse_reports(reports: DataFrame, fields: Mapping[str, JsonField]) -> DataFrame:
    return with_pinned_column(
        reports, DOCUMENT_COLUMN, report_json.parse_report(fields.values())
    )


def _result_fields(reports: DataFrame, columns: Sequence[str]) -> dict[str, JsonField]:
    fields = _get_report_field_mapping(version_key(reports.sparkSession))
    return {name: fields[name] for name in columns}


@cache
def _get_report_field_mapping(version: str) -> dict[str, JsonField]:
    """Map each result column to its JSON field in the auditor's report format."""
    return {
        "url": JsonField(("finalDisplayedUrl",), _null_to_empty),
        "requested_url": JsonField(("requestedUrl",), _null_to_empty),
        "auditor_version": JsonField((version,), _null_to_empty),
        "fetch_time": JsonField(("fetchTime",), _null_to_empty),
        "performance_score": _score_field("performance"),
        "accessibility_score": _score_field("accessibility"),
        "best_practices_score": _score_field("best-practices"),
        "seo_score": _score_field("seo"),
        **{
            name: JsonField(display_text_field(name).path, display_number)
            for name in DISPLAY_METRICS
        },
        "timing_total": JsonField(("timing",), _timing_total, "map<string, string>"),
    }


def _score_field(category: str) -> JsonField:
    return JsonField(("categories", category, "score"), decimal_number)


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _timing_total(timing: Column) -> Column:
    """Extract the total. A missing key becomes 0 and counts in averages; a null stays null."""
    has_total = F.map_contains_key(timing, "total")
    return F.when(has_total, decimal_number(timing["total"])).otherwise(0.0)

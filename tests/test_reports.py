"""Tests for flattening and summarizing reports. The malformed reports are synthetic."""

import json

from sitegauge.metrics import DISPLAY_METRICS, REPORT_FIELDS, audit_id
from sitegauge.operators.reports import (
    VERSION_KEY_SETTING,
    flatten_reports,
    quarantine_reports,
    flatten_unique_reports,
)
from sitegauge.operators.summary import compute_mode_averages, build_summary_table
from tests.support import make_df, make_report, report_text, collect_tuples


def make_reports_df(spark, *texts):
    return make_df(
        spark,
        "reports",
        [make_report(report_id, text) for report_id, text in enumerate(texts)],
    )


def collect_report_column(spark, column, texts):
    rows = collect_tuples(
        flatten_reports(make_reports_df(spark, *texts)), "report_id", column
    )
    return {list(texts)[report_id]: value for report_id, value in rows}


def test_complete_report_populates_every_column(spark):
    display_values = [
        "0.2\xa0s",
        "0.8\xa0s",
        "1.5\xa0s",
        "2.5\xa0s",
        "1,230\xa0ms",
        "0.012",
    ]
    audits = {
        audit_id(name): {"displayValue": text}
        for name, text in zip(DISPLAY_METRICS, display_values)
    }
    text = json.dumps(
        json.loads(report_text(seo=0.9, audits=audits)), indent=2, sort_keys=True
    )
    url = "https://a.example/"
    assert collect_tuples(
        flatten_reports(make_reports_df(spark, text)), *REPORT_FIELDS
    ) == [
        (url, url, "1.0", "2025-03-09T02:30:00.000Z", 0.5, 1, 1, 0.9)
        + (0.2, 0.8, 1.5, 2.5, 1230, 0.012, 5000)
    ]


def test_timing_total_defaults_to_zero_when_missing_and_preserves_null(spark):
    expected = {
        "{}": 0,
        '{"timing": null}': 0,
        '{"timing": [{"total": 1}]}': 0,
        '{"timing": {"entries": [1]}}': 0,
        '{"timing": {"total": null}}': None,
        '{"timing": {"total": "slow"}}': None,
        '{"timing": {"total": "7.5"}}': 7.5,
    }
    assert collect_report_column(spark, "timing_total", expected) == expected


def test_type_mismatch_nulls_only_the_affected_field(spark):
    seo = '"seo": {"score": 0.5}'
    expected = {
        '{"audits": 5, "categories": {"performance": "x", ' + seo + "}}": 0.5,
        '{"categories": {"performance": [{"seo": 1}], ' + seo + '}, "timing": ""}': 0.5,
        '{"a": 1, "a": 2, "flaw": "x", "categories": {' + seo + "}}": 0.5,
        '{"categories": {"seo": {"score": true}}}': None,
        '{"categories": {"seo": {"score": [1]}}}': None,
        '{"categories": {"seo": {"score": "NaN"}}}': None,
    }
    assert collect_report_column(spark, "seo_score", expected) == expected


def test_every_report_is_either_flattened_or_quarantined(spark):
    malformed = [
        '{"a":',
        "prose",
        "{} x",
        "{}}",
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    malformed += [
        '{"timing": {"total": 1,}}',
        '{"a": "\\q"}',
        '{}, "more": 1',
        "1 2",
        "\xa0",
    ]
    reasons = {
        **dict.fromkeys([None, "", " \r\n\t"], "empty"),
        **dict.fromkeys(["null", "[{}]", '"text"', '""', "3"], "not_object"),
        **dict.fromkeys(malformed, "invalid_json"),
    }
    reports_df = make_reports_df(spark, *reasons, " {} ")
    duplicated_df = reports_df.union(reports_df)
    assert collect_tuples(
        quarantine_reports(duplicated_df), "report_id", "report_json", "reason"
    ) == [(report_id, *case) for report_id, case in enumerate(reasons.items())]
    assert collect_tuples(
        flatten_unique_reports(duplicated_df), "report_id", "url"
    ) == [(len(reasons), "")]


def test_version_key_is_configurable(spark, settings):
    settings({VERSION_KEY_SETTING: "toolVersion"})
    text = '{"toolVersion": "3.1", "auditorVersion": "0"}'
    assert collect_report_column(spark, "auditor_version", [text]) == {text: "3.1"}


def test_mode_averages_aggregate_all_results_and_ignore_nulls(spark):
    texts = [
        report_text(page, score) for page, score in zip("aabb", [0.25, 0.25, 1, None])
    ]
    averages_df = compute_mode_averages(
        flatten_unique_reports(make_reports_df(spark, *texts))
    )
    assert collect_tuples(
        averages_df, "results", "performance_score", "interactive"
    ) == [(4, 0.5, None)]


def test_summary_includes_both_average_rows_for_single_mode_input(spark):
    results_df = flatten_unique_reports(
        make_reports_df(spark, report_text("b", 1), report_text("a", 0.5))
    )
    assert collect_tuples(
        build_summary_table(results_df), "row_no", "mode", "url", "performance_score"
    ) == [
        (1, "desktop-AVERAGE", None, 0.75),
        (2, "mobile-AVERAGE", None, None),
        (3, "desktop", "b", 1),
        (4, "desktop", "a", 0.5),
    ]

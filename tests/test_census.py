"""Tests for profiling the JSON keys in reports. All reports are synthetic."""

import logging

from sitegauge.analytics.census import profile_json_keys
from sitegauge.operators.reports import VERSION_KEY_SETTING, flatten_reports
from tests.support import make_df, make_report, collect_tuples


def collect_key_census(spark, *texts):
    rows = [make_report(report_id, text) for report_id, text in enumerate(texts)]
    return collect_tuples(
        profile_json_keys(make_df(spark, "reports", rows * 2).repartition(3))
    )


def test_counts_each_escaped_path_and_type_once_per_report(spark):
    nested_json = '{"a/b~": [1, 2.5, [{}], {"k": null}], "x": {"gone": 1}, "x": "1", "\\u00e9": true}'
    texts = [
        nested_json,
        '{"x": 1e999, "": []}',
        '{"x": ""}',
        "{}",
        "[1]",
        '{"auditorVersion": "2"}',
    ]
    assert collect_key_census(spark, *texts) == [
        ("", "/", "array", 1, 0.25),
        ("", "/a~1b~0", "array", 1, 0.25),
        ("", "/a~1b~0/~*", "array", 1, 0.25),
        ("", "/a~1b~0/~*", "number", 1, 0.25),
        ("", "/a~1b~0/~*", "object", 1, 0.25),
        ("", "/a~1b~0/~*/k", "null", 1, 0.25),
        ("", "/a~1b~0/~*/~*", "object", 1, 0.25),
        ("", "/x", "number", 1, 0.25),
        ("", "/x", "string", 2, 0.5),
        ("", "/é", "boolean", 1, 0.25),
        ("2", "/auditorVersion", "string", 1, 1),
    ]


def test_handles_unpaired_surrogates_and_deep_nesting(spark):
    rows = collect_key_census(spark, '{"\\ud800": 1}', '{"a":' * 400 + "0" + "}" * 400)
    assert len(rows) == 401 and rows[0][1] == "/?"


def test_profile_covers_same_reports_as_flatten_reports(spark):
    values = ["1", "NaN", "-Infinity", "01", "1,", '"\t"', "9" * 400, "9" * 1100]
    values += ["[" * depth + "]" * depth for depth in (500, 1100, 200_000)]
    texts = [
        f'{{"auditorVersion": "v{n}", "x": {value}}}' for n, value in enumerate(values)
    ]
    texts += [
        f'{{"auditorVersion": {value}}}' for value in ("1.50", "null", "true", '["é"]')
    ]
    texts += [
        None,
        "",
        '\ufeff{"auditorVersion": "marked"}',
        '{"auditorVersion": "twice"} {}',
    ]
    reports_df = make_df(
        spark,
        "reports",
        [make_report(report_id, text) for report_id, text in enumerate(texts)],
    )
    profile_df = profile_json_keys(reports_df).filter("path = '/auditorVersion'")
    results_df = flatten_reports(reports_df, ["auditor_version"])
    assert collect_tuples(profile_df, "auditor_version") == collect_tuples(
        results_df, "auditor_version"
    )


def test_warns_when_no_report_has_version_key(spark, settings, caplog):
    with caplog.at_level(logging.WARNING, "sitegauge"):
        assert collect_key_census(spark) == [] and not caplog.text
        assert collect_key_census(spark, '{"toolVersion": "3"}')[0][0] == ""
        assert "No report has the key 'auditorVersion'" in caplog.text
        caplog.clear()
        settings({VERSION_KEY_SETTING: "toolVersion"})
        assert (
            collect_key_census(spark, '{"toolVersion": "3"}')[0][0] == "3"
            and not caplog.text
        )

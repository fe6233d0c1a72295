"""Tests for the per-scan problem log and job warnings. All input is synthetic."""

import logging

import pytest

from sitegauge.cli import main
from sitegauge.plans.catalog import get_all_queries
from sitegauge.plans.jobs import scan_problem_log
from sitegauge.plans.scan_job import read_problem_log
from tests.support import (
    make_failure,
    get_physical_plan,
    make_report,
    report_text,
    scan,
    collect_tuples,
    write_tables,
)

REPORT_PATH = "out/run_1/page_desktop.json"
NO_VERSION_WARNING = "No report has the key 'auditorVersion'"
EXPECTED_WARNINGS = [
    "No audit succeeded in 1 scan(s), such as 2,",
    "No sitemap is named for 1 scan(s), such as 2.",
    NO_VERSION_WARNING,
]


@pytest.fixture
def troubled(tmp_path):
    reports = [
        make_report(1, "{}", report_path=REPORT_PATH),
        make_report(2, "{}"),
        make_report(3, "", report_path=REPORT_PATH),
    ]
    failures = [
        make_failure(1, "page"),
        make_failure(2, "page"),
        make_failure(3, "page", exit_code=1),
    ]
    return write_tables(
        tmp_path / "data",
        scans=[scan(1, url_target="page"), scan(2, base_url="a.example"), scan(3)],
        reports=reports * 2
        + [make_report(4, "", scan_id=3), make_report(5, "", scan_id=404)],
        audit_failures=failures * 2,
    )


def test_problem_log_can_be_read_per_scan_with_filter_pushdown(
    spark, troubled, tmp_path, caplog
):
    assert collect_tuples(scan_problem_log(spark, troubled, str(tmp_path))) == [
        (1, "audit_failed", "page", "ERROR", 1),
        (1, "audit_timeout", "page", "ERROR", 2),
        (1, "no_version", "", "WARNING", 2),
        (1, "unreadable_report", REPORT_PATH, "ERROR", 1),
        (2, "no_results", "", "WARNING", 1),
        (2, "robots_failed", "http://a.example/robots.txt", "WARNING", 1),
        (2, "sitemap_failed", "http://a.example/sitemap.xml", "ERROR", 1),
        (2, "sitemap_failed", "http://a.example/sitemap_index.xml", "ERROR", 1),
        (2, "sitemap_fallback", "", "WARNING", 1),
        (3, "no_source", "", "ERROR", 1),
    ]
    scan_log_df = read_problem_log(spark, str(tmp_path), 3)
    assert collect_tuples(scan_log_df, "event") == [
        ("no_source",)
    ] and "EqualTo(scan_id,3)" in str(get_physical_plan(scan_log_df))
    assert all(warning in caplog.text for warning in EXPECTED_WARNINGS)


def test_scan_job_writes_each_warning_to_log_file_once(
    spark, troubled, tmp_path, monkeypatch
):
    monkeypatch.setattr(logging.getLogger("sitegauge"), "handlers", [])
    main(
        [
            "scan",
            "--input",
            troubled,
            "--output",
            f"{tmp_path}",
            "--log-file",
            f"{tmp_path}/log",
        ]
    )
    lines = [
        line
        for line in (tmp_path / "log").read_text().splitlines()
        if "WARNING" in line
    ]
    assert [
        sum(warning in line for line in lines) for warning in EXPECTED_WARNINGS
    ] == [1, 1, 1]


@pytest.mark.parametrize("texts", [[], ["cut {"], ["{}", report_text()]])
def test_skips_version_warning_if_results_are_empty_or_any_has_a_version(
    spark, tmp_path, caplog, texts
):
    data_dir = write_tables(
        tmp_path, reports=[make_report(n, text) for n, text in enumerate(texts)]
    )
    get_all_queries()["report_results"](spark, data_dir)
    assert NO_VERSION_WARNING not in caplog.text

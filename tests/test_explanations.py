"""Tests that root cause analysis and URL template mining recover known patterns in synthetic data."""

from collections import Counter

import pytest

from sitegauge.analytics.root_causes import rank_causes
from sitegauge.analytics.templates import assign_templates
from sitegauge.plans.catalog import sql_statements
from sitegauge.plans.discovery import url_template_mining
from sitegauge.plans.pages import regression_root_causes
from tests.support import (
    time_after_start,
    make_df,
    make_report,
    report_text,
    run_sql,
    scan,
    collect_tuples,
)


def make_audit_report_text(
    page,
    score,
    script=("app.0a1b2c.js", 1000),
    extra=(),
    alt=1,
    speed=2000,
    **overrides,
):
    resources = [script, ("logo.png", 1000), *extra]
    items = [
        {"url": f"https://cdn/{name}", "transferSize": size} for name, size in resources
    ]
    audits = {
        "network-requests": {"details": {"items": items}},
        "image-alt": {"score": alt},
        "interactive": {"score": score},
    }
    return report_text(
        page, score, audits=audits, environment={"benchmarkIndex": speed}, **overrides
    )


def test_detects_and_ranks_injected_root_causes(spark):
    changes = {
        "heavier": {"script": ("app.9f8e7d.js?v=2", 3000), "alt": 0},
        "new": {"extra": [("ads.js", 500)], "speed": 1000},
        "version": {"auditorVersion": "2.0"},
        "noise": {"script": ("app.0a1b2c.js", 1050), "speed": 1950},
    }
    texts = [
        (1, make_audit_report_text(page, 0.9)) for page in [*changes, "steady"]
    ] + [(2, "{"), (2, "{}")]
    texts += [
        (2, make_audit_report_text(page, 0.5, **change))
        for page, change in changes.items()
    ]
    texts += [(2, make_audit_report_text("steady", 0.85, speed=500))]
    texts += [(1, report_text("bare", 0.9)), (2, report_text("bare", 0.5, audits=None))]
    reports = [
        make_report(n, text, scan_id=scan_id) for n, (scan_id, text) in enumerate(texts)
    ]
    scans_df = make_df(
        spark, "scans", [scan(1), scan(2, started_at=time_after_start(days=1))]
    )
    causes_df = rank_causes(make_df(spark, "reports", reports * 2), scans_df)
    assert collect_tuples(
        causes_df, "requested_url", "place", "cause", "subject", "evidence"
    ) == [
        ("bare", 1, "unexplained", "", 0),
        ("heavier", 1, "heavier_resource", "https://cdn/app.js", 1),
        ("heavier", 2, "newly_failing_audit", "image-alt", 0.02),
        ("new", 1, "slower_machine", "benchmarkIndex", 1),
        ("new", 2, "new_resource", "https://cdn/ads.js", 0.25),
        ("noise", 1, "unexplained", "", 0),
        ("version", 1, "new_auditor_version", "2.0", 0.05),
    ]


def collect_causes(spark, previous_texts, current_texts):
    texts = [(1, text) for text in previous_texts] + [
        (2, text) for text in current_texts
    ]
    reports = [
        make_report(n, text, scan_id=scan_id) for n, (scan_id, text) in enumerate(texts)
    ]
    scans_df = make_df(
        spark, "scans", [scan(1), scan(2, started_at=time_after_start(days=1))]
    )
    causes_df = rank_causes(make_df(spark, "reports", reports), scans_df)
    return collect_tuples(causes_df, "requested_url", "place", "cause", "evidence")


def test_resource_evidence_is_limited_to_net_page_size_increase(spark):
    previous_texts = [
        make_audit_report_text(page, 0.9, extra=[("old.png", 8000)])
        for page in ("lighter", "heavier")
    ]
    current_texts = [
        make_audit_report_text("lighter", 0.5, extra=[("new.png", 7000)], speed=1250),
        make_audit_report_text("heavier", 0.5, extra=[("new.png", 9000)], speed=1250),
    ]
    assert collect_causes(spark, previous_texts, current_texts) == [
        ("heavier", 1, "slower_machine", 0.6),
        ("heavier", 2, "new_resource", 0.1),
        ("lighter", 1, "slower_machine", 0.6),
    ]


def test_bytes_are_summed_per_run_and_averaged_over_runs(spark):
    current_texts = [
        make_audit_report_text("page", 0.5, extra=resources)
        for resources in ([], [], [("ads.js", 1500)] * 2)
    ]
    assert collect_causes(
        spark, [make_audit_report_text("page", 0.9)], current_texts
    ) == [("page", 1, "new_resource", 0.5)]


def test_every_regression_has_a_top_ranked_cause(spark, awkward_data):
    key_columns = ["scan_id", "requested_url", "mode", "previous_scan_id"]
    expected = run_sql(awkward_data, sql_statements()["page_regressions"])
    top_causes_df = regression_root_causes(spark, awkward_data).where("place = 1")
    assert collect_tuples(top_causes_df, *key_columns) == collect_tuples(
        expected, *key_columns
    )


def test_recovers_known_url_templates(spark):
    words = [f"word-{letter}" for letter in "abcdefghijkl"]
    paths_by_template = {
        "/": ["", "/", "/#top"],
        "/about": ["/about/"],
        "/blog/{n}/{*}.html": [
            f"/blog/{2000 + n}/{word}.html" for n, word in enumerate(words)
        ],
        "/shop/toys/{*}": [f"/shop/toys/{word}" for word in words],
        "/shop/tools/{*}": [f"/shop/tools/{word}" for word in words],
        "/search?page&q": [f"/search?q={word}&page=1" for word in words],
        "/order/{id}": ["/order/123e4567-e89b-12d3-a456-426614174000"],
    }
    expected = [
        ("a.example", f"https://a.example{path}", template)
        for template, paths in paths_by_template.items()
        for path in paths
    ]
    expected += [("b.example", "https://b.example/shop/x/y", "/shop/x/y")]
    urls_df = make_df(spark, "url string", [(url,) for _, url, _ in expected] * 2)
    assert collect_tuples(assign_templates(urls_df)) == sorted(expected)


def test_few_templates_cover_all_pages_with_up_to_three_examples_each(
    spark, medium_data
):
    pages = collect_tuples(
        run_sql(medium_data, "SELECT DISTINCT url FROM discover_site_urls")
    )
    actual = url_template_mining(spark, medium_data).toPandas()
    templates = actual[actual.example_no == 1]
    assert templates.pages.sum() == len(pages) > 10 * len(templates)
    assert list(templates.groupby("site").share.sum()) == pytest.approx(
        [1] * actual.site.nunique()
    )
    assert set(actual.example_url) <= {url for (url,) in pages}
    example_counts = Counter(zip(actual.site, actual.template))
    for row in templates.itertuples():
        assert example_counts[row.site, row.template] == min(3, row.pages)

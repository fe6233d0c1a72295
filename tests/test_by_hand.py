"""Test query edge cases on synthetic rows against hand-computed results."""

from datetime import date

import pytest

from sitegauge.plans.catalog import get_all_queries
from tests.support import (
    time_after_start,
    make_failure,
    make_report,
    report_text,
    make_response,
    scan,
    collect_tuples,
    urlset,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects `columns`."""

    def run_query(name, columns="", **tables):
        df = get_all_queries()[name](spark, write_tables(tmp_path, **tables))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in collect_tuples(df, *columns.split())
        ]

    return run_query


def make_numbered_reports(*texts, first=1, **overrides):
    return [
        make_report(report_id, text, **overrides)
        for report_id, text in enumerate(texts, first)
    ]


def painted(seconds, page="page"):
    return report_text(
        page, audits={"largest-contentful-paint": {"displayValue": f"{seconds} s"}}
    )


def make_network_report_text(page, *requests):
    items = [
        dict(zip(("url", "transferSize", "resourceType"), request))
        for request in requests
    ]
    return report_text(page, audits={"network-requests": {"details": {"items": items}}})


def test_base_url_resolves_to_first_candidate_with_latest_status_200(run):
    scans = [
        scan(1, base_url=" http://a.example "),
        scan(2, base_url="www.b.example/x"),
    ]
    scans += [scan(3, base_url="A.example"), scan(4, base_url=" ")]
    responses = [
        make_response(9, "https://a.example", "", fetched_at=time_after_start(days=-1)),
        make_response(1, "https://a.example", "", status=500),
        make_response(2, "http://a.example", "", status=204),
        make_response(3, "https://www.a.example", ""),
        make_response(4, "http://www.a.example", ""),
        make_response(5, "http://www.www.b.example/x", ""),
    ]
    assert run("base_url_resolution", scans=scans, responses=responses) == [
        (1, "https://www.a.example", 3),
        (2, "http://www.www.b.example/x", 4),
        (3, None, None),
    ]


def test_sitemap_changes_skip_failed_fetches_but_not_empty_ones(run):
    bodies = [urlset("a", "b"), urlset("x"), urlset("c.pdf", "b", "b"), "no XML"]
    responses = [
        make_response(response_id, "s", body) for response_id, body in enumerate(bodies)
    ]
    responses[1]["status"] = 503
    assert run(
        "sitemap_url_changes", "response_id loc change", responses=responses
    ) == [
        (2, "a", "removed"),
        (2, "c.pdf", "added"),
        (3, "b", "removed"),
        (3, "c.pdf", "removed"),
    ]


def test_variants_ignore_scheme_host_case_fragment_and_slashes_but_not_path_case(run):
    urls = [
        "HTTP://A.example/x//#top",
        "https://a.example/x",
        "a.example/X",
        "https://a.example/x",
    ]
    lines = [(line_id, "list", url) for line_id, url in enumerate(urls)]
    actual = run(
        "url_variant_groups",
        scans=[scan(1, csv_input_file="list")],
        url_list_lines=lines,
    )
    assert actual == [(1, "a.example/x", 3, 2, urls[0])]


def test_page_modified_on_audit_date_is_not_stale(run):
    lastmods = {
        "same": "2025-03-09T23:00",
        "later": "2025-03-10",
        "junk": "2025-02-30",
        "new": "",
    }
    entries = "".join(
        f"<url><loc>{p}</loc><lastmod>{d}</lastmod></url>" for p, d in lastmods.items()
    )
    actual = run(
        "stale_pages",
        scans=[scan(1, base_url="a.example")],
        responses=[
            make_response(
                1, "http://a.example/sitemap.xml", f"<urlset>{entries}</urlset>"
            )
        ],
        reports=make_numbered_reports(
            *map(report_text, list(lastmods)[:3]), report_text("new", fetchTime="junk")
        ),
    )
    changed_row = ("later", "changed", date(2025, 3, 10), date(2025, 3, 9))
    assert actual == [changed_row, ("new", "never_audited", None, None)]


def test_time_estimate_falls_back_from_page_mean_to_mode_mean_to_timeout(run):
    durations = [("a", 4000), ("a", 8000), ("a", 0), ("other", 18_000)]
    actual = run(
        "scan_time_estimate",
        scans=[scan(1, csv_input_file="list")],
        url_list_lines=[(1, "list", "a"), (2, "list", "b")],
        reports=make_numbered_reports(
            *(report_text(page, timing={"total": ms}) for page, ms in durations)
        ),
    )
    assert actual == [(1, 4, 1, 6 + 10 + 120 + 120 + 4 * 2)]


def test_median_run_uses_lower_median_and_breaks_ties_by_id(run):
    reports = make_numbered_reports(
        *(report_text(score=score) for score in [0.9, 0.5, None, 0.5, 0.7])
    )
    assert run("median_run_per_page", "candidates report_id", reports=reports) == [
        (4, 4)
    ]


def test_excess_of_exactly_five_is_not_an_outlier(run):
    # The median is 2.5. The absolute deviations are 0.5 (five times), 1.5 (three times), 5 and 5.5.
    reports = make_numbered_reports(*map(painted, [1, 1, 2, 2, 2, 3, 3, 4, 7.5, 8]))
    reports += make_numbered_reports(*map(painted, [1, 2, 3, 99]), first=20, scan_id=2)
    actual = run(
        "slow_audit_outliers", "report_id median_lcp deviation excess", reports=reports
    )
    assert actual == [(10, 2.5, 1, 5.5)]


def test_tied_sites_share_a_rank_and_leave_a_gap(run):
    scores = [("a/1", 0.1), ("a/1", 0.7), ("a/2", 0.9), ("b/", 0.8), ("c/", 0.3)]
    reports = make_numbered_reports(
        *(report_text(f"https://{page}", score) for page, score in scores)
    )
    actual = run("site_ranking", "category site pages score place", reports=reports)
    ranks = [row[1:] for row in actual if row[0] == "performance_score"]
    assert ranks == [("a", 2, 0.8, 1), ("b", 1, 0.8, 1), ("c", 1, 0.3, 3)]


def test_rollup_sums_sections_and_gives_threshold_scores_the_better_rating(run):
    scores = [
        ("https://A/x/1", 0.9),
        ("https://a/x?q", 0.5),
        ("https://a", 0.4),
        ("x/y", None),
    ]
    reports = make_numbered_reports(*(report_text(*args) for args in scores))
    columns = "level site section results good poor performance_score"
    assert run("site_section_rollup", columns, reports=reports) == [
        ("all", "*", "*", 4, 1, 1, 0.6),
        ("section", "a", "/", 1, 0, 1, 0.4),
        ("section", "a", "/x", 2, 1, 0, 0.7),
        ("section", "unknown-domain", "/", 1, 0, 0, None),
        ("site", "a", "*", 3, 1, 1, 0.6),
        ("site", "unknown-domain", "*", 1, 0, 0, None),
    ]


def test_versions_are_ordered_lexicographically_and_compared_on_shared_pages_only(run):
    runs = [("a", 0.2, "9"), ("a", 0.4, "9"), ("b", 0.9, "9"), ("c", 1, "9")]
    runs += [("a", 0.5, "10"), ("b", 0.9, "10"), ("c", 0, "")]
    reports = make_numbered_reports(
        *(report_text(page, score, auditorVersion=v) for page, score, v in runs)
    )
    expected = [("desktop", "10", "9", 2, 0.7, 0.6, -0.1)]
    assert run("auditor_version_shift", reports=reports) == expected


def test_difference_within_display_precision_is_not_a_mismatch(run):
    value_pairs = [
        ("1.3 s", 1200),
        ("1.3 s", 1199),
        ("1,2 s", 1200),
        (None, 0),
        ("9 s", "1200"),
    ]
    audits = [
        {"speed-index": {"displayValue": text, "numericValue": ms}}
        for text, ms in value_pairs
    ]
    reports = make_numbered_reports(*(report_text(audits=audit) for audit in audits))
    assert run(
        "display_value_mismatches", "report_id parsed expected", reports=reports
    ) == [
        (2, 1.3, 1.199),
        (3, 12, 1.2),
        (4, None, 0),
    ]


def test_third_party_weight_counts_subdomains_and_duplicate_requests(run):
    reports = make_numbered_reports(
        make_network_report_text(
            "https://a/",
            ("https://A/own", 9),
            *[("http://cdn.a/x", 5)] * 2,
            ("data:,x", 1),
        ),
        make_network_report_text("https://b/", ("https://CDN.a/y",)),
        make_network_report_text("no-site", ("https://cdn.a/z", 100)),
    )
    assert run("third_party_weight", reports=reports) == [("cdn.a", 2, 2, 3, 10)]


def test_site_weight_is_aggregated_by_resource_type(run):
    requests = [
        ("x", 100, "Script"),
        ("x", 200, "Script"),
        ("y", 100),
        ("z", None, "Font"),
    ]
    columns = "resource_type requests transfer_bytes share"
    actual = run(
        "site_weight_by_type",
        columns,
        reports=make_numbered_reports(
            make_network_report_text("https://a/", *requests)
        ),
    )
    assert actual == [
        ("Font", 1, 0, 0),
        ("Other", 1, 100, 0.25),
        ("Script", 2, 300, 0.75),
    ]


def test_scans_are_compared_on_previously_measured_pages(run):
    scans = [scan(2), scan(1, started_at=time_after_start(days=1))]
    earlier_reports = make_numbered_reports(
        *(report_text(page, 0.6) for page in "abc"), scan_id=2
    )
    later_reports = make_numbered_reports(
        *map(report_text, "abcd", [0.7, 0.2, 0.6, 1]), first=10
    )
    assert run(
        "scan_like_for_like", scans=scans, reports=earlier_reports + later_reports
    ) == [
        (1, "desktop", 1, 3, 1, 1, 0.6, 0.5),
        (2, "desktop", 3, 0, 0, 0, None, None),
    ]


def test_page_with_mean_equal_to_budget_is_not_over_budget(run):
    reports = make_numbered_reports(
        painted(2, "a"), painted(3, "a"), painted(2.6, "b"), painted(9, "")
    )
    expected = [(1, "desktop", "largest_contentful_paint", 2.5, 2, 1, "b", 2.6)]
    assert run("scan_budget_check", reports=reports) == expected


def test_page_with_50_percent_success_rate_is_retried(run):
    scans = [
        scan(n, url_target=f"p{n}", runs_per_url=4, disable_mobile=True) for n in (1, 2)
    ]
    reports = [
        make_report(1, "{}", scan_id=1, report_path="out/run_1/p1_desktop.json"),
        make_report(2, "{}", scan_id=2, report_path="out/run_1/p2_desktop.json"),
        make_report(3, "{", scan_id=2, report_path="out/run_3/p2_desktop.json"),
    ]
    failures = [make_failure(n, f"p{n}", scan_id=n, run_iteration=2) for n in (1, 2)]
    columns = "url run_iteration status attempts success_rate"
    actual = run(
        "retry_audit_tasks",
        columns,
        scans=scans,
        reports=reports,
        audit_failures=failures,
    )
    assert actual == [("p1", 2, "failed", 2, 0.5)]


def test_overwritten_report_is_lost_only_if_latest_write_is_malformed(run):
    reports = make_numbered_reports(
        report_text("a"), report_text("b"), "{", report_path="spoilt"
    )
    reports += make_numbered_reports(
        "", report_text("a"), first=4, report_path="mended"
    )
    reports += make_numbered_reports("{}", first=6, report_path="delivered twice") * 2
    assert run("overwritten_reports", reports=reports) == [
        ("mended", 2, 1, 5, False),
        ("spoilt", 3, 2, 3, True),
    ]

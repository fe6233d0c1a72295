"""Tests for scan validation, task planning and task outcomes, on inputs small enough to verify by hand."""

from sitegauge.operators import discovery, outcomes, scans, tasks, url_lists
from sitegauge.plans.data import AuditData
from tests.support import (
    time_after_start,
    make_failure,
    make_df,
    make_report,
    make_response,
    scan,
    sitemap_index,
    collect_tuples,
    urlset,
    write_tables,
)


def test_scan_selects_one_source_without_fallback(spark):
    rows = [
        scan(1, url_target=" ", csv_input_file="absent", max_urls=-1),
        scan(2, csv_input_file="absent", base_url="a.example", max_urls=-1),
        scan(3, csv_input_file="list", url_target="", max_urls=-1),
        scan(4, base_url="a.example", max_urls=0),
        scan(5, base_url="\xa0"),
    ]
    lines_df = make_df(spark, "url_list_lines", [(1, "list", "")])
    validated_df = scans.validate_scans(make_df(spark, "scans", rows), lines_df)
    assert collect_tuples(validated_df, "scan_id", "source", "rejection") == [
        (1, "single", None),
        (2, "list", "list_not_found"),
        (3, "list", "negative_cap"),
        (4, "sitemap", None),
        (5, "none", "no_source"),
    ]


def test_run_numbers_continue_from_highest_existing_run_folder(spark):
    names = ["run_1", "run_007", "run_3_old", "run_x", "run_-20", "Run_50", "run_40.5"]
    folders = [("out", name, True, time_after_start(days=-1)) for name in names]
    folders += [
        ("out", "run_30", False, time_after_start(days=-1)),
        ("out", "run_9", True, time_after_start()),
    ]
    folders = make_df(spark, "run_folders", folders)
    rows = [
        scan(1, runs_per_url=2),
        scan(2, runs_per_url=-1),
        scan(3, started_at=time_after_start(days=3)),
    ]
    scans_df = make_df(spark, "scans", [*rows, scan(4, output_dir="new")])
    expected_at_start = [(1, 8, 9), (2, 8, 7), (3, 10, 10), (4, 1, 1)]
    assert (
        collect_tuples(scans.get_run_ranges_at_start(scans_df, folders))
        == expected_at_start
    )
    allocated_ranges = collect_tuples(
        scans.allocate_run_ranges(scans_df, folders).drop("output_dir")
    )
    assert allocated_ranges == [(1, 10, 11), (2, 12, 11), (3, 12, 12), (4, 1, 1)]


def test_scan_label_prefers_base_url_over_target_url(spark):
    target_url = " https://B.example:8080/x"
    rows = [
        scan(1, base_url="a.example/en", url_target=target_url),
        scan(2, url_target=target_url),
        scan(3, url_target="b.example/x"),
        scan(4, csv_input_file="list"),
        scan(5, csv_input_file="list", max_urls=0),
    ]
    lines_df = make_df(
        spark, "url_list_lines", [(2, "list", "http://c.example"), (1, "list", ",x")]
    )
    labels_df = scans.label_scans(
        make_df(spark, "scans", rows), url_lists.listed_urls(lines_df)
    )
    names = ["a.example_en", "B.example_8080", "unknown-domain", "c.example"]
    paths = [f"out/reports/{name}-20250309_023000.csv" for name in names]
    assert collect_tuples(labels_df, "scan_id", "summary_path") == list(
        enumerate([*paths, None], start=1)
    )


def test_root_sitemaps_come_from_robots_txt_or_fall_back_to_default_paths(spark):
    robots_txt = "SITEMAP: /s.xml\r\n Sitemap: /indented\n#Sitemap: /x\rsitemap:\n"
    robots_txt += "Sitemap: http://x # note"
    responses = [
        make_response(1, "http://a.example/robots.txt", robots_txt),
        make_response(
            2,
            "http://b.example/robots.txt",
            "Sitemap: /old",
            fetched_at=time_after_start(days=-1),
        ),
        make_response(3, "http://b.example/robots.txt", "Sitemap: /error", status=404),
    ]
    rows = [scan(1, base_url="a.example"), scan(2, base_url="b.example/blog/")]
    base_urls_df = discovery.get_scan_base_urls(make_df(spark, "scans", rows))
    root_sitemaps_df = discovery.find_root_sitemaps(
        base_urls_df, make_df(spark, "responses", responses)
    )
    assert collect_tuples(root_sitemaps_df, "sitemap_url", "origin") == [
        ("http://a.example", "robots"),
        ("http://a.example/s.xml", "robots"),
        ("http://b.example/blog/sitemap.xml", "fallback"),
        ("http://b.example/blog/sitemap_index.xml", "fallback"),
        ("http://x # note", "robots"),
    ]


def test_max_urls_applies_after_asset_filtering_and_deduplication(spark, tmp_path):
    responses = [
        make_response(
            1, "http://a.example/sitemap.xml", sitemap_index("one", "two", "absent")
        ),
        make_response(2, "one", urlset("http://a/x_y", "http://a/z", "http://a/a.pdf")),
        make_response(3, "two", urlset("http://a/x/y", "http://a/x_y")),
    ]
    rows = [scan(1, base_url="a.example", max_urls=2, disable_mobile=True)]
    data = AuditData(spark, write_tables(tmp_path, scans=rows, responses=responses))
    tasks_df = tasks.flag_collisions(data.tasks)
    assert collect_tuples(tasks_df, "pos", "url", "report_path", "path_collides") == [
        (1, "http://a/x/y", "out/run_1/a_x_y_desktop.json", True),
        (2, "http://a/x_y", "out/run_1/a_x_y_desktop.json", True),
    ]


def test_interrupted_scan_resumes_after_last_attempted_task(spark, tmp_path):
    def make_page_report(report_id, page, text):
        return make_report(
            report_id, text, report_path=f"out/run_1/{page}_desktop.json"
        )

    data_dir = write_tables(
        tmp_path,
        scans=[scan(1, csv_input_file="list", disable_mobile=True)],
        url_list_lines=[
            (line_no, "list", page) for line_no, page in enumerate("abcdeafe")
        ],
        reports=[
            make_page_report(1, "a", "{}"),
            make_page_report(2, "a", "{"),
            make_page_report(3, "c", None),
        ],
        audit_failures=[make_failure(1, "a"), make_failure(2, "d")],
    )
    data = AuditData(spark, data_dir, scans.LIST)
    statuses_df = outcomes.with_audit_outcome(data.tasks, data.reports, data.failures)
    expected = [
        "ok",
        "missing",
        "corrupt",
        "failed",
        "missing",
        "ok",
        "missing",
        "missing",
    ]
    assert collect_tuples(statuses_df, "pos", "status") == list(
        enumerate(expected, start=1)
    )
    assert collect_tuples(outcomes.remaining_tasks(statuses_df), "queue_no", "url") == [
        (1, "e"),
        (2, "f"),
    ]

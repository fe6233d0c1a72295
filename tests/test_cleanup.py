"""Tests for URL list cleanup. All pages, reports and failures are synthetic."""

from pathlib import Path

import pytest

from sitegauge.plans.data import AuditData
from sitegauge.plans.scans import cleaned_url_lists
from sitegauge.sinks.url_lists import get_latest_url_lists_dir, write_url_lists
from sitegauge.sources.url_lists import read_url_lists
from tests.support import (
    make_failure,
    make_df,
    make_report,
    report_text,
    scan,
    collect_tuples,
    write_tables,
)

A = "https://a.example"
SPECIAL_CHARS_URL = 'https://www.a.example/ü,"😀"\nx'

REDIRECTS = {
    f"{A}/old": f"{A}/between",
    f"{A}/between": SPECIAL_CHARS_URL,
    f"{A}/ring": f"{A}/ring2",
    f"{A}/ring2": f"{A}/ring",
    f"{A}/sold": "https://b.example/",
    f"{A}/manual": f"{A}/manual.PDF",
    f"{A}/elsewhere": f"{A}/shaky",
}

# (input URL, expected action, expected position in the cleaned list)
LISTED_URLS = [
    (f"{A}/gone", "dead", None),
    (f"{A}/old", "kept", 1),
    (f"{A}/ring", "loop", None),
    (f"{A}/sold", "off_site", None),
    (f"{A}/manual", "not_a_page", None),
    ("a.example/bare", "not_a_page", None),
    ("HTTP://A.example/shaky/#top", "kept", 2),
    (f"{A}/between", "duplicate", 1),
    (f"{A}/shaky", "duplicate", 2),
    (f"{A}/gone/", "kept", 3),
]


def test_cleaned_list_is_usable_as_next_scan_input(spark, tmp_path):
    texts = [
        report_text(url, finalDisplayedUrl=target) for url, target in REDIRECTS.items()
    ]
    failures = [
        (1, "gone"),
        (2, "gone"),
        (3, "shaky"),
        (4, "shaky"),
        (5, "gone/"),
        (5, "gone/"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        scans=[scan(1, csv_input_file="list"), scan(2, url_target=f"{A}/gone")],
        url_list_lines=[
            (line_id, "list", row[0]) for line_id, row in enumerate(LISTED_URLS)
        ],
        reports=[
            make_report(report_id, text, scan_id=9)
            for report_id, text in enumerate(texts)
        ],
        audit_failures=[
            make_failure(failure_id, f"{A}/{page}") for failure_id, page in failures
        ],
    )
    actions_df = cleaned_url_lists(spark, data_dir, str(tmp_path))
    expected = [(1, pos, *row) for pos, row in enumerate(LISTED_URLS, 1)] + [
        (2, 1, *LISTED_URLS[0])
    ]
    assert collect_tuples(actions_df.drop("target")) == expected

    export_dir = get_latest_url_lists_dir(spark, f"{tmp_path}/next_url_lists")
    assert [file.name for file in Path(export_dir).iterdir() if file.is_file()] == [
        "1.csv"
    ]
    next_scan_data = AuditData(spark, None, "list")
    next_scan_data.use_table(
        "scans", make_df(spark, "scans", [scan(3, csv_input_file="1.csv")])
    )
    next_scan_data.use_table("url_list_lines", read_url_lists(spark, export_dir))
    expected_urls = [SPECIAL_CHARS_URL, LISTED_URLS[6][0], LISTED_URLS[9][0]]
    assert collect_tuples(next_scan_data.selected_urls, "pos", "url") == list(
        enumerate(expected_urls, start=1)
    )


def test_latest_url_lists_dir_ignores_incomplete_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_url_lists_dir(spark, str(tmp_path))
    entries_df = make_df(spark, "scan_id bigint, pos bigint, url string", [(-1, 1, A)])
    first_dir, second_dir = (
        write_url_lists(df, str(tmp_path)) for df in (entries_df, entries_df.limit(0))
    )
    (tmp_path / "000003").mkdir()
    assert get_latest_url_lists_dir(spark, str(tmp_path)) == second_dir
    assert [*tmp_path.rglob("*.csv")] == [Path(first_dir, "-1.csv")]

"""End-to-end tests for the scan job and its CLI. All sites and reports are synthetic."""

import csv
import json
import logging
import os

import pytest

from sitegauge.cli import main, parse_options
from sitegauge.plans import scan_job
from sitegauge.plans.data import AuditData
from sitegauge.stores.tables import load
from tests.support import (
    time_after_start,
    make_report,
    report_text,
    scan,
    inject_failure_once,
    collect_tuples,
    write_files,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    def make_scan_report(report_id, scan_id, slug, mode, text):
        path = f"out/run_1/{slug}_{mode}.json"
        return make_report(
            report_id, text, scan_id=scan_id, mode=mode, report_path=path
        )

    return write_tables(
        tmp_path / "data",
        scans=[
            scan(1, url_target="https://a.example"),
            scan(2, url_target="https://b.example"),
            scan(3, base_url="unreachable.example"),
            scan(4, csv_input_file="absent.csv"),
        ],
        reports=[
            make_scan_report(1, 1, "a.example", "desktop", report_text()),
            make_scan_report(2, 1, "a.example", "mobile", "{"),
            make_scan_report(3, 2, "b.example", "mobile", report_text()),
            make_scan_report(4, 2, "unplanned", "mobile", report_text()),
        ],
    )


def test_incremental_run_parses_only_scans_with_changed_plan_or_report(
    spark, tmp_path, monkeypatch
):
    def make_scan_report(report_id, scan_id, page, text):
        path = f"out/run_1/{page}_desktop.json"
        return make_report(report_id, text, scan_id=scan_id, report_path=path)

    def triage_spy(reports, original_triage=scan_job.triage_reports):
        parsed_ids[:] = [
            report_id for (report_id,) in collect_tuples(reports, "report_id")
        ]
        return original_triage(reports)

    def run_job(max_urls, last_report_text, source=None):
        scans = [
            scan(1, csv_input_file="list", max_urls=max_urls),
            scan(2, url_target="//z"),
        ]
        lines = [(line_number, "list", page) for line_number, page in enumerate("ab")]
        reports = [*list_scan_reports, make_scan_report(4, 2, "__z", last_report_text)]
        input_dir = write_tables(
            tmp_path / "in", scans=scans, url_list_lines=lines, reports=reports
        )
        ledger_df = scan_job.run_scans(
            AuditData(spark, input_dir, source), output_dir
        ).ledger
        quarantined_ids = collect_tuples(
            load(spark, f"{output_dir}/quarantine"), "report_id"
        )
        return (
            parsed_ids,
            dict(collect_tuples(ledger_df, "scan_id", "results")),
            quarantined_ids,
        )

    output_dir = str(tmp_path / "out")
    parsed_ids = []
    valid_text = report_text()
    list_scan_reports = [
        make_scan_report(1, 1, "a", valid_text),
        make_scan_report(2, 1, "b", valid_text),
        make_scan_report(3, 1, "c", "{"),
    ]
    monkeypatch.setattr(scan_job, "triage_reports", triage_spy)
    assert run_job(1, "{") == ([1, 2, 3, 4], {1: 1, 2: 0}, [(3,), (4,)])
    assert run_job(1, "{") == ([], {1: 1, 2: 0}, [(3,), (4,)])
    assert run_job(1, valid_text) == ([4], {1: 1, 2: 1}, [(3,)])
    assert run_job(2, valid_text) == ([1, 2, 3], {1: 2, 2: 1}, [(3,)])
    # An interrupted run over other scans overwrites the quarantine table, forcing a full reparse.
    inject_failure_once(monkeypatch, scan_job, "_record_bad_input", after=True)
    with pytest.raises(InterruptedError):
        run_job(2, valid_text, source="single")
    assert run_job(2, valid_text) == ([1, 2, 3, 4], {1: 2, 2: 1}, [(3,)])


@pytest.mark.parametrize("name", ["options.json", "options.yaml"])
def test_config_file_fills_only_unset_options(tmp_path, name):
    config_path = tmp_path / name
    config_path.write_text(
        json.dumps({"input": "in", "output": "out", "max-urls": 5, "db_table": "t"})
    )
    options = parse_options(
        ["scan", "--config-file", str(config_path), "--output", "mine"]
    )
    assert (options.input, options.max_urls, options.db_table) == ("in", 5, "t")
    assert options.output == "mine"


@pytest.mark.parametrize(
    "arguments",
    [
        "scan --input in",
        "plan --output out",
        "plan --output out --base-url a.example",
        "query x --input in",
        "list --config-file absent",
        "watch x --input in --output out",
        "watch pairs --report-tree tree --output out",
        "watch results --input in --output out --max-urls 3",
        "watch results --input in --output out --disorder-minutes 3",
        "query report_results --input in --since 2025-01-01",
        "query report_results --input in --url-lists lists",
        "query report_results --input in --workers 3",
    ],
)
def test_rejects_incomplete_commands_and_inapplicable_options(arguments):
    with pytest.raises(SystemExit):
        parse_options(arguments.split())


def test_since_and_until_filter_scans_by_start_time(spark, tmp_path):
    scans = [
        scan(hour, url_target="a", started_at=time_after_start(hours=hour))
        for hour in range(-1, 3)
    ]
    path_args = [
        "--input",
        write_tables(tmp_path / "data", scans=scans),
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "plan",
            *path_args,
            "--since",
            "2025-03-09T02:30",
            "--until",
            "2025-03-09T05:30+01:00",
        ]
    )
    assert set(collect_tuples(load(spark, f"{tmp_path}/tasks"), "scan_id")) == {
        (0,),
        (1,),
    }


def test_single_scan_runs_from_plain_files_without_input_tables(spark, tmp_path):
    report_dir = tmp_path / "tree"
    output_dir = tmp_path / "out"
    write_files(
        tmp_path / "lists",
        {"pages.csv": "https://a.example/z\nhttps://a.example/b\nc\n"},
    )
    write_files(
        report_dir,
        {"audits/run_4/a.example_b_desktop.json": report_text("earlier run")},
    )
    os.utime(report_dir / "audits/run_4", (0, 0))
    options = f"""--csv-input-file pages.csv --url-lists {tmp_path}/lists --report-tree {report_dir}
        --output {output_dir} --max-urls 2 --started-at 2020-01-02T03:04:05""".split()

    main(["plan", *options])
    tasks = collect_tuples(load(spark, f"{output_dir}/tasks"), "report_path", "url")
    write_files(report_dir, {path: report_text(url) for path, url in tasks})
    write_files(
        report_dir,
        {"audits/run_4/late_desktop.json": report_text("late for the earlier run")},
    )
    main(["scan", *options])

    lines = (
        (output_dir / "csv/audits/reports/a.example-20200102_030405.csv")
        .read_text()
        .splitlines()
    )
    assert [(*line.split(",")[:2], line[-1]) for line in lines[3:]] == [
        (mode, f"https://a.example/{page}", "5")
        for page in "zb"
        for mode in ("desktop", "mobile")
    ]


def test_csv_input_file_accepts_direct_path(spark, tmp_path):
    write_files(tmp_path, {"pages.csv": "b,note\n\na\n"})
    options = [
        "--csv-input-file",
        f"{tmp_path}/pages.csv",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["plan", *options, "--disable-mobile"])
    assert collect_tuples(load(spark, f"{tmp_path}/out/tasks"), "pos", "url") == [
        (1, "b"),
        (2, "a"),
    ]
    main(["plan", *options, "--csv-input-file", f"{tmp_path}/absent.csv"])
    rejected_df = load(spark, f"{tmp_path}/out/rejected_scans")
    assert collect_tuples(rejected_df, "rejection") == [("list_not_found",)]


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "report_quarantine" in capsys.readouterr().out
    main(
        [
            "query",
            "report_quarantine",
            "--input",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "invalid_json" in capsys.readouterr().out
    assert collect_tuples(
        load(spark, f"{tmp_path}/out/report_quarantine"), "report_id"
    ) == [(2,)]

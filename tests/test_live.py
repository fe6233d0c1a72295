"""Tests for streaming jobs and stores on multi-file tables. All reports are synthetic."""

import pyarrow.parquet as pq
import pytest

from sitegauge.cli import main
from sitegauge.plans.catalog import get_all_queries, sql_statements
from sitegauge.plans.data import RESULTS_SETTING
from sitegauge.sources.batches import split_into_file_batches
from sitegauge.sources.tables import SCHEMAS, read_table
from sitegauge.stores.tables import load
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_report,
    report_text,
    run_sql,
    collect_tuples,
    write_files,
    write_tables,
)

NUM_FILES = 4


@pytest.fixture(scope="module")
def in_many_files(awkward_data, tmp_path_factory):
    """Return a copy of `awkward_data` with each table split round-robin across several files."""
    root = tmp_path_factory.mktemp("many_files")
    for name in SCHEMAS:
        table = pq.read_table(f"{awkward_data}/{name}.parquet")
        table_dir = root / f"{name}.parquet"
        table_dir.mkdir()
        for file_index in range(NUM_FILES):
            partition = table.take(list(range(file_index, table.num_rows, NUM_FILES)))
            pq.write_table(partition, table_dir / f"{file_index}.parquet")
    return str(root)


def test_store_is_loaded_in_batches_of_whole_files(spark, awkward_data, in_many_files):
    batches = split_into_file_batches(
        read_table(spark, in_many_files, "reports"), "report_id"
    )
    files_per_batch = [
        collect_tuples(batch.select("_metadata.file_name").distinct())
        for batch in batches
    ]
    assert len(files_per_batch) == 3 and sum(files_per_batch, []) == [
        (f"{n}.parquet",) for n in range(NUM_FILES)
    ]
    name = "page_score_history"
    expected = run_sql(awkward_data, sql_statements()[name])
    assert_same_rows(get_all_queries()[name](spark, in_many_files), expected)


def test_queries_can_read_from_streamed_results(
    spark, awkward_data, in_many_files, tmp_path, settings
):
    main(["watch", "results", "--input", in_many_files, "--output", str(tmp_path)])
    settings({RESULTS_SETTING: f"{tmp_path}/live_results/results"})
    empty_data_dir = write_tables(tmp_path / "empty")
    for name in ("report_results", "site_weekly_trend", "slow_audit_outliers"):
        expected = run_sql(awkward_data, sql_statements()[name])
        assert_same_rows(get_all_queries()[name](spark, empty_data_dir), expected)
    assert not get_all_queries()["approx_distinct_pages"](
        spark, empty_data_dir
    ).isEmpty()


def test_watch_ingests_only_new_files(spark, tmp_path):
    table_dir = tmp_path / "data" / "reports.parquet"
    table_dir.mkdir(parents=True)
    for report_id, score in enumerate([1, 0.5]):
        table = make_arrow_table(
            SCHEMAS["reports"], [make_report(report_id, report_text(score=score))]
        )
        pq.write_table(table, table_dir / f"{report_id}.parquet")
        main(
            [
                "watch",
                "averages",
                "--input",
                str(table_dir.parent),
                "--output",
                str(tmp_path),
            ]
        )
    averages_df = load(spark, f"{tmp_path}/live_averages/averages")
    assert collect_tuples(averages_df, "results", "performance_score") == [(2, 0.75)]


def test_watch_ingests_report_directory_tree(spark, tmp_path):
    write_files(
        tmp_path / "tree", {"run_1/a_mobile.json": "{}", "run_2/a_mobile.json": "{}"}
    )
    main(
        [
            "watch",
            "results",
            "--report-tree",
            f"{tmp_path}/tree",
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_tuples(
        load(spark, f"{tmp_path}/live_results/results"), "run_iteration"
    ) == [(1,), (2,)]

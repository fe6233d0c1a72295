"""Tests that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from sitegauge.plans.catalog import get_all_queries, sql_statements
from tests.support import assert_same_rows, run_sql, write_tables

QUERIES_WITH_SQL = sorted(get_all_queries().keys() & sql_statements().keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, awkward_data, cluster_like, name):
    expected = run_sql(awkward_data, sql_statements()[name])
    assert expected.num_rows > 0
    assert_same_rows(get_all_queries()[name](spark, awkward_data), expected)


@pytest.mark.parametrize(
    "name",
    [
        "summary_csv_export",
        "sitemap_index_cycles",
        "redirect_chain_ends",
        "page_score_history",
        "cleaned_url_lists",
        "report_detail_tables",
        "scan_problem_log",
        "daily_site_metrics_refresh",
        "approx_common_resources",
        "audit_failure_risk",
        "mobile_score_prediction",
        "page_profile_clusters",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert get_all_queries()[name](spark, write_tables(tmp_path)).isEmpty()

"""Tests that compare sketches and samples with exact results from the same tables."""

import numpy as np
import pytest

from sitegauge.analytics.planning import sample_sections
from sitegauge.analytics.resources import find_common_resources
from sitegauge.analytics.sketches import (
    PERCENTILES,
    estimate_distinct_pages,
    page_sketches,
)
from sitegauge.plans.discovery import section_page_sample
from sitegauge.plans.sites import approx_distinct_pages, approx_metric_percentiles
from sitegauge.stores.tables import load
from tests.support import (
    time_after_start,
    make_df,
    make_report,
    report_text,
    run_sql,
    collect_tuples,
)


def test_percentile_rank_error_is_within_one_percent(spark, medium_data):
    statement = """
        SELECT period, mode, metric, list(value) AS all_values
        FROM (SELECT *, unnest([strftime(arrived_at, '%Y-%m'), 'all']) AS period FROM metric_values)
        WHERE value IS NOT NULL
        GROUP BY ALL
    """
    exact = collect_tuples(run_sql(medium_data, statement))
    estimates = collect_tuples(approx_metric_percentiles(spark, medium_data))
    assert [row[:4] for row in estimates] == [
        (*key, len(values)) for *key, values in exact
    ]
    for row, (*_, values) in zip(estimates, exact):
        assert list(row[4:]) == sorted(row[4:])
        for fraction, estimate in zip(PERCENTILES.values(), row[4:]):
            assert np.mean(np.array(values) <= estimate) >= fraction - 0.01
            assert np.mean(np.array(values) < estimate) <= fraction + 0.01


def test_distinct_page_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, awkward_data, tmp_path
):
    statement = """
        SELECT coalesce(site, '*') AS a, coalesce(period, 'all') AS b, count(*),
               count(DISTINCT requested_url)
        FROM (SELECT *, strftime(arrived_at, '%Y-%m') AS period FROM result_details)
        WHERE requested_url <> ''
        GROUP BY CUBE (site, period)
    """
    exact = collect_tuples(run_sql(awkward_data, statement))
    estimates = collect_tuples(
        approx_distinct_pages(spark, awkward_data, str(tmp_path))
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.03, abs=1
    )
    assert (
        collect_tuples(
            estimate_distinct_pages(load(spark, f"{tmp_path}/page_sketches"))
        )
        == estimates
    )


def test_distinct_page_total_deduplicates_across_months_at_high_cardinality(spark):
    rows = [
        (f"https://a.example/{i + 30_000 * month}", time_after_start(days=31 * month))
        for month in (0, 1)
        for i in range(60_000)
    ]
    results_df = make_df(spark, "requested_url string, arrived_at timestamp_ntz", rows)
    totals_df = estimate_distinct_pages(page_sketches(results_df)).filter(
        "site = '*' AND period = 'all'"
    )
    assert totals_df.first().pages == pytest.approx(90_000, rel=0.03)


def test_finds_common_resources_when_long_tail_exceeds_sketch_size(spark):
    def make_report_json(report_id):
        names = [f"rare{report_id}-{n}" for n in range(20)] + ["everywhere"] * 2
        names += ["just-enough"] * (report_id % 10 == 0) + ["too-few"] * (
            report_id % 10 == 1 < report_id
        )
        items = [{"url": f"https://cdn.example/{name}"} for name in names]
        return report_text(audits={"network-requests": {"details": {"items": items}}})

    reports_df = make_df(
        spark,
        "reports",
        [
            make_report(report_id, make_report_json(report_id))
            for report_id in range(1000)
        ],
    )
    assert collect_tuples(find_common_resources(reports_df, min_share=0.1)) == [
        ("https://cdn.example/everywhere", 1000, 1000),
        ("https://cdn.example/just-enough", 100, 1000),
    ]


def test_samples_up_to_five_pages_per_section_uniformly(spark, medium_data):
    statement = """
        SELECT scan_id, '/' || regexp_extract(url, '^\\w+://[^/?#]+/([^/?#]*)', 1) AS section,
               list(url ORDER BY url) AS urls
        FROM discover_site_urls
        GROUP BY ALL
    """
    urls_by_section = {
        row[:2]: row[2] for row in collect_tuples(run_sql(medium_data, statement))
    }
    sample = collect_tuples(section_page_sample(spark, medium_data))
    assert [row[:3] for row in sample] == [
        (*key, sample_rank)
        for key, urls in urls_by_section.items()
        for sample_rank in range(1, min(5, len(urls)) + 1)
    ]
    assert len({(scan_id, url) for scan_id, _, _, url, _, _ in sample}) == len(sample)
    relative_positions = []
    for scan_id, section, _, url, size, weight in sample:
        urls = urls_by_section[scan_id, section]
        assert (size, weight) == (len(urls), len(urls) / min(5, len(urls)))
        relative_positions += [(urls.index(url) + 0.5) / size] * (size > 5)
    assert len(relative_positions) > 200 and np.mean(
        relative_positions
    ) == pytest.approx(0.5, abs=0.06)


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [(1, f"https://a.example/blog/{i}") for i in range(100)]

    def collect_sample(input_rows, seed):
        pages_df = make_df(spark, "scan_id bigint, url string", input_rows)
        return collect_tuples(sample_sections(pages_df, seed=seed))

    assert (
        collect_sample(rows, 1)
        == collect_sample(reversed(rows), 1)
        != collect_sample(rows, 2)
    )

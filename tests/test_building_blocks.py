"""Test the skew-resistant operators against their standard equivalents on data with a hot key."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitegauge.operators.frames import get_latest_per_key
from sitegauge.operators.joins import (
    join_by_id,
    lookup_join,
    semi_join,
    prefilter_by_id,
    salted_join,
)
from sitegauge.operators.ordering import OrderedGroups
from sitegauge.operators.percentiles import exact_percentiles
from sitegauge.operators.tasks import cap_urls, url_pools
from tests.support import assert_same_rows, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which about two thirds of the rows have the key "hot"."""
    rng = random.Random(4)
    keys = ["hot"] * 20 + list("abcdefwxyz")
    values = [None, *range(40)]
    records = [(rng.choice(keys), i, rng.choice(values)) for i in range(3000)]
    rng.shuffle(records)
    return make_df(spark, "key string, turn bigint, value bigint", records)


def largest_partition_fraction(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("slices", [1, 8, 50])
def test_ordered_groups_match_window_functions(rows, settings, slices):
    settings({"spark.sql.shuffle.partitions": slices})
    weight = F.zeroifnull("value")
    ordered_groups = (
        OrderedGroups(rows, ["key"], ["turn"])
        .with_numbers("place", total="size")
        .with_running_sum("so_far", weight)
        .with_running_max("highest", F.col("value"))
        .with_previous("before", ["value"])
    )
    window = Window.partitionBy("key").orderBy("turn")
    expected_columns = {
        "place": F.count("*").over(window),
        "size": F.count("*").over(Window.partitionBy("key")),
        "so_far": F.sum(weight).over(window),
        "highest": F.max("value").over(window),
        "before": F.lag(F.struct("value")).over(window),
    }
    assert sorted(ordered_groups.rows.collect()) == sorted(
        rows.withColumns(expected_columns).collect()
    )


def test_ordered_groups_split_hot_key_across_partitions(rows, settings):
    settings({"spark.sql.shuffle.partitions": 64})
    numbered_df = OrderedGroups(rows, ["key"], ["turn"]).with_numbers("place").rows
    assert largest_partition_fraction(numbered_df.filter("place > 0")) < 0.2


def test_exact_percentiles_match_numpy(rows):
    quantiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    non_null_rows = collect_tuples(rows.dropna(), "key", "value")
    for key, count, *actual in collect_tuples(
        exact_percentiles(rows, ["key"], F.col("value"), quantiles)
    ):
        values = [value for group, value in non_null_rows if group == key]
        assert count == len(values)
        assert actual == pytest.approx(np.quantile(values, list(quantiles.values())))


def test_get_latest_per_key_keeps_whole_rows_and_ranks_nulls_lowest(spark):
    records = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        ("b", None, 3, "z"),
    ]
    df = make_df(spark, "key string, time int, id int, note string", records)
    assert (
        collect_tuples(get_latest_per_key(df, ["key"], ["time", "id"])) == records[2:]
    )


def test_salted_join_matches_inner_join_and_distributes_hot_key(spark, rows):
    right_df = make_df(
        spark, "key string, other int", [("hot", 1), ("hot", 2), ("a", 3), ("none", 4)]
    )
    joined_df = salted_join(rows, right_df, ["key"], "turn", rows_per_salt=50)
    assert_same_rows(joined_df, rows.join(right_df, "key"))
    assert largest_partition_fraction(joined_df) < 0.35


def test_lookup_join_on_aggregate_allows_aqe_skew_join(rows, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = rows.groupBy("key").count()
    joined_df = lookup_join(rows.repartition(8), counts_df, ["key"])
    assert_same_rows(joined_df, rows.join(counts_df, "key"))
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("max_ids", "kept"), [(2, [5, 8]), (1, [5, 6, 7, 8])])
def test_prefilter_broadcasts_only_within_max_ids(spark, rows, max_ids, kept):
    filtered_df = prefilter_by_id(
        rows, make_df(spark, "turn bigint", [(5,), (8,)]), "turn", max_ids
    )
    assert collect_tuples(filtered_df, "turn") == [(turn,) for turn in kept]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (max_ids == 2) and "hashpartitioning" not in plan


@pytest.mark.parametrize("max_bytes", [1000, 10])
def test_semi_join_is_exact_and_broadcasts_only_within_max_bytes(
    spark, rows, max_bytes
):
    matched_df = semi_join(
        rows, make_df(spark, "turn bigint", [(5,), (8,), (8,)]), ["turn"], max_bytes
    )
    assert collect_tuples(matched_df, "turn") == [(5,), (8,)]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == (max_bytes == 1000)


def test_join_by_id_broadcasts_only_within_max_ids(spark, cluster_like):
    for max_ids in (50, 49):
        joined_df = join_by_id(
            spark.range(100), spark.range(50), "id", "left_anti", max_ids
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == (max_ids == 50)
        assert joined_df.count() == 50


def test_cap_urls_enforces_limits_across_blocks(spark):
    urls = [f"page{i:02}" for i in range(30)]
    pages_df = make_df(
        spark, "base string, url string", [("site", url) for url in reversed(urls)]
    )
    pools = url_pools(
        make_df(spark, "csv_input_file string, line_id int, url string", []), pages_df
    )
    limits = [-1, 0, 1, 3, 4, 5, 8, 30, 2**31 - 1]
    scan_limits_df = make_df(
        spark,
        "scan_id int, source string, pool string, max_urls int",
        [(limit, "sitemap", "site", limit) for limit in limits]
        + [(77, "list", "site", 5)],
    )
    assert collect_tuples(
        cap_urls(pools, scan_limits_df, block_size=4), "scan_id", "pos", "url"
    ) == [
        (limit, pos, url)
        for limit in limits
        for pos, url in enumerate(urls[: max(limit, 0)], start=1)
    ]

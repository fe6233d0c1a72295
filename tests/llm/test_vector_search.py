"""Test exact inner product search and approximate nearest neighbours against brute force."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from sitegauge.llm import inner_products, queries, vectors
from sitegauge.llm.inner_products import (
    compute_bound_factors,
    scan_block,
    top_inner_products,
)
from sitegauge.llm.neighbours import CollisionIndex, LshParams, nearest_neighbours
from tests.llm.support import read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (3, [0.0, 2.0, 2.0]),
    (4, [-1.0]),
    (5, [0.0, 0.0]),
    (6, None),
    (7, [1.0, None]),
    (8, [math.nan, 1.0]),
    (9, [-math.inf, 1.0]),
    (10, []),
    (None, [5.0, 5.0]),
]


def make_vectors_df(spark, rows, element_type="double"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(points, query_ids, k, score_fn, sign):
    ranked = []
    for query_id in query_ids:
        scored = [
            (sign * score_fn(points[query_id], candidate), i)
            for i, candidate in enumerate(points)
        ]
        top_k = sorted(hit for hit in scored if hit[1] != query_id)[:k]
        ranked += [
            (query_id, rank, i, sign * value)
            for rank, (value, i) in enumerate(top_k, 1)
        ]
    return ranked


def distance(a, b):
    return float(np.linalg.norm(a - b))


def collect_sorted(hits_df):
    return sorted(map(tuple, hits_df.collect()))


def generate_skewed_vectors(count):
    """Generate vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, 8)) * [9, 7, 5, 3, 2, 1, 1, 1]
    points = np.floor(points * rng.lognormal(size=(count, 1))).astype(int)
    points[::3], points[10] = points[0], 0
    return points


@pytest.mark.parametrize("block_rows", [4, 100, 10_000])
def test_top_inner_products_match_brute_force_with_ties_and_skew(spark, block_rows):
    points = generate_skewed_vectors(300)
    df = make_vectors_df(spark, enumerate(points.tolist()), "int")
    hits_df = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 7, block_rows=block_rows
    )
    assert collect_sorted(hits_df) == brute_force_top_k(
        points, range(0, 300, 10), 7, np.dot, -1
    )


@pytest.mark.parametrize(
    "search, score, sign",
    [(top_inner_products, np.dot, -1), (nearest_neighbours, distance, 1)],
)
def test_each_query_is_processed_once_across_batches(
    spark, monkeypatch, search, score, sign
):
    monkeypatch.setattr(vectors, "QUERY_BLOCKS_PER_WAVE", 2)
    monkeypatch.setattr(vectors, "MAX_BLOCK_VALUES", 8 * 6)
    points = generate_skewed_vectors(30) + 1
    df = make_vectors_df(spark, enumerate(points.tolist()), "int")
    assert collect_sorted(search(df, df, 29)) == brute_force_top_k(
        points, range(30), 29, score, sign
    )


def test_bound_factors_give_upper_bounds_on_inner_products():
    points = np.random.default_rng(2).normal(size=(200, 16)) * np.linspace(4, 0.1, 16)
    query_factors, candidate_factors = compute_bound_factors(points[:50], points)
    assert candidate_factors.shape[1] < points.shape[1]
    assert (query_factors @ candidate_factors.T >= points[:50] @ points.T).all()


def test_scan_block_prunes_most_pairs_before_exact_scoring(monkeypatch):
    points = np.random.default_rng(3).normal(size=(4000, 32)) * np.linspace(3, 0.2, 32)
    pair_counts = []
    original_exact_scores = inner_products._exact_scores

    def spy_exact_scores(
        query_vectors, query_indices, candidate_vectors, candidate_indices
    ):
        pair_counts.append(len(query_indices))
        return original_exact_scores(
            query_vectors, query_indices, candidate_vectors, candidate_indices
        )

    monkeypatch.setattr(inner_products, "_exact_scores", spy_exact_scores)
    query_block = vectors.VectorBlock(
        np.arange(20), points[:20], pa.table({"to_beat": [-math.inf] * 20})
    )
    _, ids, _ = scan_block(
        query_block, vectors.VectorBlock(np.arange(4000), points, None), 5, True
    )
    assert ids.tolist() == [
        hit[2] for hit in brute_force_top_k(points, range(20), 5, np.dot, -1)
    ]
    assert sum(pair_counts) < 0.1 * 20 * 4000


def test_prunes_blocks_of_low_norm_vectors(spark, monkeypatch):
    df = make_vectors_df(
        spark, [(i, [100.0 if i < 20 else 1.0, i / 100]) for i in range(200)]
    )
    candidate_counts = []
    original_search_cells = vectors.search_cells

    def spy_search_cells(queries_df, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_search_cells(queries_df, candidates_df, *args)

    monkeypatch.setattr(vectors, "search_cells", spy_search_cells)
    assert (
        top_inner_products(df.filter("vec_id = 0"), df, 3, block_rows=50).count() == 3
    )
    assert candidate_counts[1] == 0


def test_top_inner_products_handles_edge_case_vectors(spark):
    df = add_conflicting_columns(make_vectors_df(spark, EDGE_CASE_VECTORS))
    actual = collect_sorted(
        top_inner_products(df.filter("vec_id IN (1, 6, 7, 8)"), df, 20)
    )
    assert actual == [
        (1, 1, 2, 1),
        (1, 2, 3, 0),
        (1, 3, 5, 0),
        (1, 4, 10, 0),
        (1, 5, 4, -1),
    ]


def test_integer_scores_are_exact_and_saturate_at_long_max(spark):
    df = make_vectors_df(
        spark, [(0, [2**31 + 1]), (1, [2**31 + 3]), (2, [2**40])], "long"
    )
    actual = collect_sorted(top_inner_products(df.filter("vec_id = 0"), df, 2))
    assert actual == [(0, 1, 2, 2**63 - 1), (0, 2, 1, (2**31 + 1) * (2**31 + 3))]


def test_quantized_top_products_match_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.QUANTIZED_TOP_PRODUCTS_SQL).to_arrow_table()
    assert_same_rows(queries.quantized_top_products(spark, medium_data), expected)


def test_queries_handle_invalid_and_extreme_components(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (100, [math.nan]),
        (200, [3e38, 0.0]),
        *EDGE_CASE_VECTORS,
    ]
    make_vectors_df(spark, rows, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    products = collect_sorted(queries.quantized_top_products(spark, str(tmp_path)))
    assert {hit[0] for hit in products} == {0, 200}
    assert products[:3] == [
        (0, 1, 200, 2**63 - 1),
        (0, 2, 1, 32 * 64),
        (0, 3, 2, 32 * 64),
    ]
    neighbours = collect_sorted(queries.embedding_neighbours(spark, str(tmp_path)))
    assert [hit[2] for hit in neighbours if hit[0] == 0] == [1, 2, 4, 3, 200]


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_empty_input_has_no_hits_and_single_vector_matches_only_itself(spark, search):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0])])
    for queries_df, candidates_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert search(queries_df, candidates_df, 3).collect() == []
    assert search(single_df, single_df, 3, skip_own_id=False).count() == 1


def test_embedding_neighbours_meet_recall_target_with_exact_distances(
    spark, medium_data
):
    rows = sorted(
        read_table_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    expected = brute_force_top_k(points, range(0, len(points), 100), 10, distance, 1)
    actual = collect_sorted(queries.embedding_neighbours(spark, medium_data))
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            distance(points[query_id], points[neighbour_id]), rel=1e-12
        )


def test_neighbours_break_ties_by_id_across_blocks_and_partitionings(spark):
    points = np.random.default_rng(4).normal(size=(600, 12))
    points[::3] = points[0]
    df = make_vectors_df(spark, enumerate(points.tolist()))
    hits, repartitioned_hits = (
        collect_sorted(
            nearest_neighbours(
                input_df.filter("vec_id % 20 = 0"), input_df, 5, block_rows=25
            )
        )
        for input_df in (df, df.repartition(5))
    )
    expected = brute_force_top_k(points, range(0, 600, 20), 5, distance, 1)
    assert hits == repartitioned_hits and hits[:5] == [
        (0, n, 3 * n, 0.0) for n in range(1, 6)
    ]
    assert len(
        {hit[::2] for hit in hits} & {hit[::2] for hit in expected}
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize("width, scale", [(2, 1e-9), (16, 1.0), (64, 1.0), (200, 1e12)])
def test_collision_counting_prunes_candidates_and_keeps_recall_at_any_scale(
    width, scale
):
    points = np.random.default_rng(5).normal(size=(4000, width))
    points *= scale / np.linalg.norm(points, axis=1, keepdims=True)
    self_mask = np.eye(30, 4000, dtype=bool)
    num_recalled = 0
    num_verified = 0
    for query_id, distances in enumerate(
        CollisionIndex(points, LshParams()).verified(points[:30], 10, self_mask)
    ):
        indices = np.flatnonzero(~np.isnan(distances))
        nearest = np.argsort(np.linalg.norm(points - points[query_id], axis=1))[1:11]
        num_recalled = num_recalled + np.isin(nearest, indices).sum()
        num_verified = num_verified + len(indices)
    assert num_recalled >= 0.9 * 300 and num_verified < 0.5 * 30 * 4000


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    df = add_conflicting_columns(make_vectors_df(spark, EDGE_CASE_VECTORS))
    actual = collect_sorted(
        nearest_neighbours(df.filter("vec_id IN (1, 5, 6, 8, 10)"), df, 10)
    )
    assert actual == [(1, 1, 2, 0.0), (1, 2, 4, 2.0), (1, 3, 3, 3.0)]

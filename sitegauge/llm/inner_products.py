"""Exact top-k inner product search over candidates sorted by descending norm.

The Cauchy-Schwarz inequality prunes at three levels, each using a query's current k-th best score
as the threshold:

1. Blocks. The block with the largest norms is searched first. A query is then sent only to the
   blocks whose maximum norm could still reach the threshold.
2. Within a block, a query's scan stops at the first vector whose norm is too small.
3. Pairs. Vectors are projected onto the block's singular vectors. The partial sum over the leading
   components, plus the product of the residual norms, is an upper bound on the score.

The remaining pairs are scored on the original vectors, so rounding never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sitegauge.folders import materialize, materialize_with_metric
from sitegauge.llm import vectors
from sitegauge.llm.vectors import VectorBlock, Hits

BLOCK_ROWS = 16_384

# The partial sum uses enough leading components to cover this fraction of a block's squared norm.
HEAD_ENERGY = 0.85

# Every bound is relaxed by this fraction of the product of the norms, well above rounding error.
_TOLERANCE = 1e-9

_STEP_ROWS = 1024
_VALUES_PER_GATHER = 1 << 21
_LONG_MAX = np.iinfo(np.int64).max


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's `k` highest inner products as (query_id, rank, vec_id, score).

    Ties go to the smaller id, and a query with fewer than `k` candidates returns all of them. The
    score is a saturating long if both inputs have integer vectors, and a double otherwise.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, and shorter vectors are zero-padded. Other columns are ignored. The result
    is empty if either input is empty.
    """
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    prepare_args = (id_column, vector_column, numeric_type, block_rows)
    partitioned_df, num_blocks = _partition_by_norm(
        *vectors.prepare_vectors(candidates, *prepare_args)
    )
    search_fn = partial(scan_block, k=k, skip_own_id=skip_own_id)

    def search_batch(batch_df: DataFrame, num_query_blocks: int) -> DataFrame:
        initial_queries = batch_df.withColumns(
            {"block": F.lit(0), "to_beat": F.lit(-np.inf)}
        )
        first_block = partitioned_df.filter("block = 0").withColumn(
            "query_block", vectors.replicate_to_blocks(num_query_blocks)
        )
        first_hits = materialize(
            vectors.search_cells(initial_queries, first_block, search_fn, numeric_type)
        )

        pruned_queries = _prune_query_block_pairs(
            batch_df, first_hits, partitioned_df, num_blocks, k
        )
        pruned_candidates = partitioned_df.join(
            pruned_queries.select(*vectors.BLOCK_PAIR_KEY).distinct(), "block"
        )
        remaining_hits = vectors.search_cells(
            pruned_queries, pruned_candidates, search_fn, numeric_type
        )
        return vectors.top_k_per_query(
            first_hits.union(remaining_hits), k, F.desc("score")
        )

    return vectors.search_in_batches(
        *vectors.prepare_vectors(queries, *prepare_args), search_batch
    )


def _length() -> Column:
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _partition_by_norm(candidates: DataFrame, num_blocks: int) -> tuple[DataFrame, int]:
    """Range-partition the candidates by descending norm, breaking ties by id."""
    partitioned_df = candidates.withColumn("length", _length()).repartitionByRange(
        num_blocks, F.desc("length"), "id"
    )
    with_block_id = partitioned_df.withColumn("block", F.spark_partition_id())
    return materialize_with_metric(with_block_id, F.zeroifnull(F.max("block")) + 1)


def _prune_query_block_pairs(
    queries: DataFrame,
    first_hits: DataFrame,
    candidates: DataFrame,
    num_blocks: int,
    k: int,
) -> DataFrame:
    """Return one row per query and remaining block that could contain one of its top `k` hits."""
    kth_score = F.when(F.count("*") >= k, F.min("score").cast("double")).alias(
        "to_beat"
    )
    kth_scores = first_hits.groupBy(F.col("query_id").alias("id")).agg(kth_score)
    block_max_norms = (
        candidates.filter("block > 0")
        .groupBy("block")
        .agg(F.max("length").alias("longest"))
    )
    return (
        queries.withColumn("length", _length())
        .join(kth_scores, "id", "left")
        .withColumn("to_beat", F.coalesce("to_beat", F.lit(-np.inf)))
        .withColumn("block", vectors.replicate_to_blocks(num_blocks))
        .join(block_max_norms, "block")
        .filter(
            F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col("to_beat")
        )
    )


def scan_block(
    queries: VectorBlock, candidates: VectorBlock, k: int, skip_own_id: bool
) -> Hits:
    """Return each query's top `k` candidates in one block, pruned by its `to_beat` threshold."""
    norms = np.linalg.norm(candidates.vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    ids = candidates.ids[order]
    sorted_vectors = candidates.vectors[order]
    norms = norms[order]
    query_factors, candidate_factors = compute_bound_factors(
        queries.vectors, sorted_vectors
    )
    query_norms = np.linalg.norm(queries.vectors, axis=1) * (1 + _TOLERANCE)
    to_beat = queries.rows["to_beat"].to_numpy().copy()
    results = []
    for start in range(0, len(query_norms), _STEP_ROWS):
        active = np.arange(start, min(start + _STEP_ROWS, len(query_norms)))
        top_hits = (active[:0], ids[:0], sorted_vectors[:0, 0])
        for chunk in _iter_growing_slices(len(ids), k + 1):
            active = active[query_norms[active] * norms[chunk.start] >= to_beat[active]]
            if not active.size:
                break
            upper_bounds = query_factors[active] @ candidate_factors[chunk].T
            query_idx, candidate_idx = np.nonzero(upper_bounds >= to_beat[active, None])
            query_idx = active[query_idx]
            candidate_idx = candidate_idx + chunk.start
            if skip_own_id:
                not_self = queries.ids[query_idx] != ids[candidate_idx]
                query_idx = query_idx[not_self]
                candidate_idx = candidate_idx[not_self]
            scores = _exact_scores(
                queries.vectors, query_idx, sorted_vectors, candidate_idx
            )
            top_hits = _merge_top_k(
                top_hits, (query_idx, ids[candidate_idx], scores), k, to_beat
            )
        results.append(top_hits)
    query_idx, hit_ids, scores = map(np.concatenate, zip(*results))
    return queries.ids[query_idx], hit_ids, scores


def compute_bound_factors(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return reduced-dimension vectors whose inner products are upper bounds on the exact ones.

    Each holds the projection onto the candidates' leading singular vectors, the norm of the
    residual, and a tolerance term.
    """
    float_candidates = candidates.astype(np.float64)
    _, energies, components = np.linalg.svd(
        float_candidates.T @ float_candidates, hermitian=True
    )
    num_components = (
        np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum()) + 1
    )

    def reduce_dimensions(matrix: np.ndarray) -> np.ndarray:
        projected = matrix @ components[:num_components].T
        residual_norms = np.linalg.norm(
            matrix - projected @ components[:num_components], axis=1
        )
        return np.column_stack(
            [
                projected,
                residual_norms,
                np.linalg.norm(matrix, axis=1) * _TOLERANCE**0.5,
            ]
        )

    return reduce_dimensions(queries.astype(np.float64)), reduce_dimensions(
        float_candidates
    )


def _iter_growing_slices(count: int, size: int) -> Iterator[slice]:
    """Yield slices over `count` rows. They start small because early thresholds prune little."""
    start = 0
    while start < count:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, _STEP_ROWS)


def _exact_scores(
    queries: np.ndarray, asking: np.ndarray, candidates: np.ndarray, places: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(asking), candidates.dtype)
    pairs_per_chunk = max(1, _VALUES_PER_GATHER // candidates.shape[1])
    for start in range(0, len(asking), pairs_per_chunk):
        chunk = slice(start, start + pairs_per_chunk)
        left = queries[asking[chunk]]
        right = candidates[places[chunk]]
        exact = np.einsum("ij,ij->i", left, right)
        if exact.dtype.kind == "i":
            approx = np.einsum("ij,ij->i", left, right, dtype=np.float64)
            overflowed = np.abs(approx - exact) > _LONG_MAX
            exact[overflowed] = np.where(approx[overflowed] > 0, _LONG_MAX, -_LONG_MAX)
        scores[chunk] = exact
    return scores


def _merge_top_k(top_hits: Hits, new_hits: Hits, k: int, to_beat: np.ndarray) -> Hits:
    """Merge hits into each query's top `k`. Update `to_beat` in place for queries with `k` hits."""
    meets_threshold = new_hits[2] >= to_beat[new_hits[0]]
    query_idx, ids, scores = (
        np.concatenate([old, new[meets_threshold]])
        for old, new in zip(top_hits, new_hits)
    )
    order = np.lexsort((ids, -scores, query_idx))
    query_idx = query_idx[order]
    ids = ids[order]
    scores = scores[order]
    rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
    to_beat[query_idx[rank == k]] = scores[rank == k]
    return query_idx[rank <= k], ids[rank <= k], scores[rank <= k]

"""Approximate nearest neighbour search with query-aware locality-sensitive hashing (QALSH).

Each block of candidates is indexed by its projections onto random lines, with one sorted array per
line. A query centres a window on its own projection in each array, and a vector *collides* once
for every window that contains it. Vectors that reach the collision threshold are verified by
computing their exact distance. The windows are then widened (virtual rehashing) until the k
nearest verified vectors lie within the corresponding search radius.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (VLDB 2015), without its cap on the number of verified vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.llm import vectors
from sitegauge.llm.vectors import VectorBlock, Hits

BLOCK_ROWS = 8192

# Minimum growth factor of the search radius between rehashing rounds.
_MIN_GROWTH = 1.1

# Approximate fraction of a block covered by the initial windows.
_INITIAL_FRACTION = 1 / 8

# Queries are processed in batches sized so that their collision counts fit in the CPU cache.
_COUNTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LshParams:
    """Parameters for the random projections and their search windows.

    `half_width` is a window's half-width as a multiple of the search radius. `recall` is the
    probability that a vector exactly at the radius is verified; it is higher for closer vectors.
    """

    min_lines: int = 128
    half_width: float = 1.5
    recall: float = 0.95
    seed: int = 0

    def threshold(self, num_projections: int) -> int:
        """Return the minimum number of collisions required to verify a vector."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(self.half_width) - 1
        stddev = math.sqrt(num_projections * collision_prob * (1 - collision_prob))
        return max(
            1,
            math.floor(
                num_projections * collision_prob - normal.inv_cdf(self.recall) * stddev
            ),
        )

    def directions(self, dim: int) -> np.ndarray:
        """Return one projection direction per row. Full orthogonal bases reduce collision count noise."""
        shape = (math.ceil(self.min_lines / dim), dim, dim)
        bases, _ = np.linalg.qr(np.random.default_rng(self.seed).normal(size=shape))
        return bases.reshape(-1, dim) * math.sqrt(dim)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    hashing: LshParams = LshParams(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate `k` nearest candidates as (query_id, rank, vec_id, score).

    The score is the exact Euclidean distance. Ties are broken by the smaller id, and a query with
    fewer than `k` candidates gets all of them. Rows are excluded if the id is null or the vector is
    null, zero or has a null or non-finite component. Rows are deduplicated by id, and shorter
    vectors are zero-padded. Other columns are ignored. The result is empty if either input is
    empty, and does not depend on input partitioning.
    """
    is_nonzero = F.exists(vector_column, lambda x: x != 0)
    prepare_args = (id_column, vector_column, "double", block_rows)
    candidates_df, num_blocks = vectors.prepare_vectors(
        candidates.filter(is_nonzero), *prepare_args
    )
    candidates_df = candidates_df.withColumn("block", vectors.assign_block(num_blocks))

    def search_batch(batch_df: DataFrame, num_query_blocks: int) -> DataFrame:
        hits_df = vectors.search_cells(
            batch_df.withColumn("block", vectors.replicate_to_blocks(num_blocks)),
            candidates_df.withColumn(
                "query_block", vectors.replicate_to_blocks(num_query_blocks)
            ),
            partial(_search_block, k=k, skip_own_id=skip_own_id, hashing=hashing),
            "double",
        )
        return vectors.top_k_per_query(hits_df, k, F.asc("score"))

    return vectors.search_in_batches(
        *vectors.prepare_vectors(queries.filter(is_nonzero), *prepare_args),
        search_batch,
    )


def _search_block(
    queries: VectorBlock,
    candidates: VectorBlock,
    k: int,
    skip_own_id: bool,
    hashing: LshParams,
) -> Hits:
    index = CollisionIndex(candidates.vectors, hashing)
    hits = []
    batch_size = max(1, _COUNTS_PER_BATCH // len(candidates.ids))
    for start in range(0, len(queries.ids), batch_size):
        batch_ids = queries.ids[start : start + batch_size]
        batch_vectors = queries.vectors[start : start + batch_size]
        distances = index.verified(
            batch_vectors, k, (candidates.ids == batch_ids[:, None]) & skip_own_id
        )
        rows, cols = np.nonzero(distances <= _kth_smallest(distances, k)[:, None])
        cols = cols[np.lexsort((cols, distances[rows, cols], rows))]
        is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        rows, cols = rows[is_top_k], cols[is_top_k]
        hits.append((batch_ids[rows], candidates.ids[cols], distances[rows, cols]))
    return tuple(map(np.concatenate, zip(*hits)))


class CollisionIndex:
    """LSH index over one block of vectors, storing sorted projections and each vector's ranks."""

    def __init__(self, points: np.ndarray, hashing: LshParams):
        self._points = points
        self._half_width = hashing.half_width
        self._directions = hashing.directions(points.shape[1])
        self._threshold = hashing.threshold(len(self._directions))
        projections = self._directions @ points.T
        order = np.argsort(projections, axis=1)
        self._lines = np.take_along_axis(projections, order, 1)
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(points)))
        np.put_along_axis(self._ranks, order, np.arange(len(points)), 1)

    def verified(
        self, queries: np.ndarray, k: int, skip_mask: np.ndarray
    ) -> np.ndarray:
        """Run a top-`k` search and return each query's distances, with NaN for unverified vectors."""
        distances = np.full(skip_mask.shape, np.nan)
        pending = ~skip_mask
        centres = self._directions @ queries.T
        active_queries = np.arange(len(queries))
        radii = self._first_radii(centres)
        while len(active_queries):
            collisions = self._collisions(
                centres[:, active_queries], self._half_width * radii
            )
            is_frequent = (collisions >= self._threshold) | ~np.isfinite(radii)[:, None]
            for query_idx, frequent_indices in zip(
                active_queries, map(np.flatnonzero, is_frequent & pending)
            ):
                differences = self._points.take(frequent_indices, 0)
                differences -= queries[query_idx]
                distances[query_idx, frequent_indices] = (
                    np.einsum("ij,ij->i", differences, differences) ** 0.5
                )
            pending &= ~is_frequent

            kth_distance = _kth_smallest(distances[active_queries], k)
            # Collision counts grow more slowly than the radius, so this step does not overshoot.
            kth_largest_count = -_kth_smallest(
                -collisions.astype(np.int32) * ~skip_mask[active_queries], k
            )
            growth = np.maximum(
                _MIN_GROWTH, self._threshold / np.maximum(1, kth_largest_count)
            )
            is_active = (kth_distance > radii) & pending.any(axis=1)
            radii = np.minimum(kth_distance, radii * growth)[is_active]
            active_queries = active_queries[is_active]
            pending = pending[is_active]
        return distances

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Count, for each query and vector, how many of the query's windows contain the vector."""
        shape = (len(half_widths), len(self._points))
        rank_dtype = self._ranks.dtype
        counts = np.zeros(shape, np.min_scalar_type(len(self._lines)))
        offsets = np.empty(shape, rank_dtype)
        is_inside = np.empty(shape, bool)
        for line, ranks, line_centres in zip(self._lines, self._ranks, centres):
            low = line.searchsorted(line_centres - half_widths, "left").astype(
                rank_dtype
            )[:, None]
            high = line.searchsorted(line_centres + half_widths, "right").astype(
                rank_dtype
            )[:, None]
            # Unsigned subtraction wraps for ranks below the window, so one comparison checks both bounds.
            np.less(np.subtract(ranks, low, out=offsets), high - low, out=is_inside)
            counts += is_inside.view(np.uint8)
        return counts

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        """Return nonzero radii at which a typical window covers `_INITIAL_FRACTION` of the block."""
        positions = np.array(
            [
                line.searchsorted(line_centres)
                for line, line_centres in zip(self._lines, centres)
            ]
        )
        points_per_side = int(len(self._points) * _INITIAL_FRACTION / 2)
        last_idx = len(self._points) - 1
        gaps = [
            np.abs(
                np.take_along_axis(self._lines, np.clip(bound, 0, last_idx), 1)
                - centres
            )
            for bound in (positions - points_per_side - 1, positions + points_per_side)
        ]
        min_radii = np.maximum(
            1e-12 * np.abs(centres).max(axis=0), np.finfo(np.float64).tiny
        )
        return np.maximum(
            np.median(np.minimum(*gaps), axis=0) / self._half_width, min_radii
        )


def _kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th smallest value, or infinity if it has fewer than k non-NaN values."""
    if k > values.shape[1]:
        return np.full(len(values), np.inf)
    return np.fmin(np.partition(values, k - 1, axis=1)[:, k - 1], np.inf)

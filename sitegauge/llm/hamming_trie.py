"""Self-join of 64-bit fingerprints within a Hamming distance, using binary trie traversal.

Spark handles the top levels of the trie. The bits are split round-robin into `distance + 1` bands,
so by the pigeonhole principle two fingerprints within the distance match on at least one full band.
With that band as the trie's first levels, both fall in the same *subtree*, and subtrees can be
joined independently. A subtree too large for one task, e.g. because of many near-duplicates, is
split again on its remaining bits.

Within a task, node pairs are traversed level by level while counting mismatched bits. A pair is
pruned, along with all its descendants, as soon as it exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize, materialize_with_metric, write_out
from sitegauge.llm.texts import add_package_to_worker_path
from sitegauge.operators.joins import lookup_join

FINGERPRINT_BITS = 64
MAX_SUBTREE_ROWS = 50_000

# Maximum node pairs expanded per step. The rest stay on a stack, which bounds task memory.
_PAIRS_PER_STEP = 1 << 16
_POPCOUNT_TABLE = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, distance: int, max_subtree_rows: int = MAX_SUBTREE_ROWS
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all pairs within `distance`.

    The `fingerprint` values must be distinct. Each task reduces its pairs to at most one edge per
    fingerprint.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    add_package_to_worker_path(fingerprints_df.sparkSession)
    subtrees_df = _partition_into_subtrees(
        fingerprints_df.select("fingerprint"), distance + 1, max_subtree_rows
    )
    partitioned_df = subtrees_df.repartition("subtree").sortWithinPartitions("subtree")
    return partitioned_df.mapInArrow(
        partial(_link_subtrees, distance=distance), "a long, b long"
    )


def _partition_into_subtrees(
    fingerprints_df: DataFrame, num_bands: int, max_rows: int
) -> DataFrame:
    """Return (subtree, fingerprint) with every near-duplicate pair sharing a size-bounded subtree.

    `fixed` is the mask of bits shared by all rows in a subtree. Splitting stops once fewer than
    `num_bands` bits remain, at which point the subtree has fewer than 2 ** num_bands rows.
    """
    fixed_mask = F.col("fixed")
    single_bits = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    free_bits = F.filter(single_bits, lambda bit: fixed_mask.bitwiseAND(bit) == 0)
    band_masks = F.transform(
        F.sequence(F.lit(0), F.lit(num_bands - 1)),
        lambda band: F.aggregate(
            F.filter(free_bits, lambda _, i: i % num_bands == band),
            fixed_mask,
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )
    subtree_key = F.xxhash64(fixed_mask, fixed_mask.bitwiseAND(F.col("fingerprint")))
    root_df = fingerprints_df.sparkSession.range(1).select(F.col("id").alias("fixed"))
    initial_masks = F.lit(root_df.select(band_masks).first()[0]).cast("array<long>")
    pending_df = fingerprints_df.withColumn(
        "fixed", F.explode(initial_masks)
    ).withColumn("subtree", subtree_key)
    completed_dfs = []
    while True:
        sizes_df = (
            pending_df.filter(F.bit_count(fixed_mask) + num_bands <= FINGERPRINT_BITS)
            .groupBy("subtree", "fixed")
            .count()
        )
        oversized_df = sizes_df.filter(F.col("count") > max_rows).withColumn(
            "masks", band_masks
        )
        oversized_df, oversized_count = materialize_with_metric(
            oversized_df, F.count("*"), keep=write_out
        )
        if not oversized_count:
            return reduce(DataFrame.unionByName, completed_dfs, pending_df).select(
                "subtree", "fingerprint"
            )
        completed_dfs.append(
            lookup_join(pending_df, oversized_df, ["subtree", "fixed"], "left_anti")
        )
        skewed_df = lookup_join(pending_df, oversized_df, ["subtree", "fixed"], "inner")
        split_df = skewed_df.select("fingerprint", F.explode("masks").alias("fixed"))
        pending_df = materialize(split_df.withColumn("subtree", subtree_key))


def _link_subtrees(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for subtrees, values in _rebatch_by_subtree(batches):
        order = np.lexsort((values.view(np.uint64), subtrees))
        subtrees, values = subtrees[order], values[order]
        _, starts, sizes = np.unique(subtrees, return_index=True, return_counts=True)
        roots = np.arange(len(values))
        for left, right in find_trie_pairs(
            values.view(np.uint64), starts, starts + sizes, distance
        ):
            roots = _union_sets(roots, left, right)
        min_values = values.copy()
        np.minimum.at(min_values, roots, values)
        has_edge = min_values[roots] != values
        yield pa.record_batch({"a": min_values[roots][has_edge], "b": values[has_edge]})


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input that is sorted by subtree so that no subtree spans two batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_subtree_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_subtree_start]
        buffer = buffer[:, last_subtree_start:]
    yield buffer


def find_trie_pairs(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within `distance` that are in the same range, once per pair.

    Each range of `values` must be sorted and distinct, which makes it an implicit trie: a node is a
    range of values with a common prefix, and its children are the subranges whose next bit is 0
    and 1.
    """
    prefix_sums_by_bit = {}
    root_pairs = np.array([starts, ends, starts, ends, np.zeros_like(starts)])
    stack = [(FINGERPRINT_BITS - 1, root_pairs[:, ends - starts > 1])]
    while stack:
        bit, pairs = stack.pop()
        if bit not in prefix_sums_by_bit:
            is_set = (values >> np.uint64(bit)) & np.uint64(1)
            prefix_sums_by_bit[bit] = np.append(0, np.cumsum(is_set, dtype=np.int64))
        pairs = _expand_child_pairs(pairs, prefix_sums_by_bit[bit], distance)
        # Two single-value nodes cannot branch further, so compare them directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        xor_popcounts = _POPCOUNT_TABLE[(values[left] ^ values[right]).view(np.uint8)]
        is_match = (xor_popcounts.reshape(-1, 8).sum(axis=1) <= distance) & (
            left != right
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        internal_pairs = pairs[:, ~is_leaf_pair]
        for start in range(0, internal_pairs.shape[1], _PAIRS_PER_STEP):
            stack.append((bit - 1, internal_pairs[:, start : start + _PAIRS_PER_STEP]))


def _expand_child_pairs(
    pairs: np.ndarray, prefix_sums: np.ndarray, distance: int
) -> np.ndarray:
    """Expand node pairs by one trie level, pruning those that exceed `distance`.

    The rows are left start, left end, right start, right end and mismatch count.
    """

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = end - (prefix_sums[end] - prefix_sums[start])
        return [(start, split_index), (split_index, end)]

    child_pairs = []
    for left_bit, left in enumerate(split_node(pairs[0], pairs[1])):
        for right_bit, right in enumerate(split_node(pairs[2], pairs[3])):
            mismatches = pairs[4] + (left_bit != right_bit)
            both_non_empty = (left[0] < left[1]) & (right[0] < right[1])
            valid_indices = np.flatnonzero(
                both_non_empty & (left[0] <= right[0]) & (mismatches <= distance)
            )
            child_pairs.append(
                np.array([row[valid_indices] for row in (*left, *right, mismatches)])
            )
    return np.hstack(child_pairs)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, compressing paths so each index points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

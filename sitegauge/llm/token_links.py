"""Corpus-level co-occurrence counts between the token ids of two tokenizers.

Two tokens are *linked* if they belong to the same alignment group. A document's links are stored as
distinct id pairs with occurrence counts, never individually. A huge group with few distinct ids,
such as a long line of dashes, therefore has a cost proportional to its length.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import write_out
from sitegauge.llm.lists import (
    FlatListArray,
    to_list_array,
    flat,
    sizes_to_offsets,
    segment_sums,
)
from sitegauge.llm.texts import make_temp_column_name
from sitegauge.operators.frames import with_pinned_column
from sitegauge.operators.joins import lookup_join

# An id pair is packed into one integer, with the B id in the low ID_BITS bits and the A id above.
ID_BITS = 20

# Maximum number of most frequent pairs to broadcast. This many pairs take 34 MB.
MAX_BROADCAST_PAIRS = 2_000_000

SCORES = ("n_links", "n_best", "count_sum")

# Ids on one side of a group are deduplicated when that side has at least this many tokens.
_LARGE_GROUP_THRESHOLD = 8

_TOKENS_PER_BATCH = 1 << 17
_SEPARATORS = ",|;"
_LINK_FIELD_TYPES = {
    **dict.fromkeys(["n_a", "n_b", "n_groups"], "bigint"),
    "groups_sha256": "string",
    **dict.fromkeys(["pairs", "times"], "array<bigint>"),
}


def extract_document_links(alignment: Column | str = "alignment") -> Column:
    """Summarize a document's alignment as a struct column.

    - `pairs` holds the distinct linked id pairs, and `times` the occurrence count of each.
    - `n_a`, `n_b` and `n_groups` are the token and group counts.
    - `groups_sha256` hashes the groups serialized as "a1,a2|b1;a3|b2,b3", or is empty without groups.

    When applied directly after `align_tokens`, Spark runs both UDFs in the same Python worker, so
    the token id arrays never reach the JVM.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _LINK_FIELD_TYPES.items()
    )
    return F.arrow_udf(_summarize_alignments, schema)(alignment)


def count_token_pairs(links_df: DataFrame, links_column: str = "links") -> DataFrame:
    """Build the A-to-B token id mapping table: (pair, a_id, b_id, documents, is_best).

    `documents` is the number of rows that link the pair, and `is_best` marks the pairs with the
    highest count for their A id. Counts are pre-aggregated map-side, and each window partition is
    bounded by the B vocabulary size.
    """
    pair = F.col("pair")
    doc_count = F.col("documents")
    return (
        links_df.select(F.explode(F.col(links_column)["pairs"]).alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("documents"))
        .withColumns(
            {"a_id": F.shiftright(pair, ID_BITS), "b_id": pair % (1 << ID_BITS)}
        )
        .withColumn(
            "is_best", doc_count == F.max(doc_count).over(Window.partitionBy("a_id"))
        )
        .select("pair", "a_id", "b_id", "documents", "is_best")
    )


def score_links(
    links_df: DataFrame,
    links_column: str = "links",
    max_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add three scores from each row's `extract_document_links` struct and drop its `pairs` and `times`.

    `n_links` is the number of links, `n_best` counts those whose pair is the best for its A id (ties
    included), and `count_sum` sums the `documents` count of each link's pair. Every row is kept and
    counts as a document, including duplicates. Rows without tokens get zeros, and empty input gives
    empty output. Existing columns with the same names are replaced.

    The input is materialized once, so drop large columns first. Up to `max_pairs` of the most
    frequent pairs are broadcast and looked up map-side. Only links of rarer pairs need a shuffle join.
    """
    row_id_column = make_temp_column_name("row")
    scores_column = make_temp_column_name("scores")
    links = F.col(links_column)
    materialized_df = write_out(
        links_df.withColumn(row_id_column, F.monotonically_increasing_id())
    )
    counts_df = write_out(count_token_pairs(materialized_df, links_column))
    rare_threshold = _get_rare_count_threshold(counts_df, max_pairs)
    frequent_df = counts_df.filter(F.col("documents") > rare_threshold).select(
        "pair", "documents", "is_best"
    )
    lookup_table = [
        column.to_numpy() for column in frequent_df.toArrow().sort_by("pair").columns
    ]
    broadcast_lookup = links_df.sparkSession.sparkContext.broadcast(lookup_table)

    def score_batch(pairs, link_counts):
        return _score_frequent_pairs(
            flat(pairs), flat(link_counts).values, *broadcast_lookup.value
        )

    schema = "n_links long, n_best long, count_sum long, rest array<struct<pair:long, times:long>>"
    frequent_scores = F.arrow_udf(score_batch, schema)(links["pairs"], links["times"])
    scored_df = with_pinned_column(materialized_df, scores_column, frequent_scores)
    scored_df = scored_df.withColumn(links_column, links.dropFields("pairs", "times"))
    frequent_sums = {name: F.col(scores_column)[name] for name in SCORES}
    if not rare_threshold:
        return scored_df.withColumns(frequent_sums).drop(row_id_column, scores_column)

    rare_scores_column = make_temp_column_name("more")
    link_count = F.col("times")
    terms = (
        link_count,
        link_count * F.col("is_best").cast("long"),
        link_count * F.col("documents"),
    )
    rare_scores_df = (
        lookup_join(
            scored_df.select(row_id_column, F.inline(F.col(scores_column)["rest"])),
            counts_df,
            ["pair"],
            "inner",
        )
        .groupBy(row_id_column)
        .agg(
            F.struct(
                *(F.sum(term).alias(name) for term, name in zip(terms, SCORES))
            ).alias(rare_scores_column)
        )
    )
    totals = {
        name: F.col(name) + F.zeroifnull(F.col(rare_scores_column)[name])
        for name in SCORES
    }
    joined_df = (
        scored_df.withColumns(frequent_sums)
        .drop(scores_column)
        .join(rare_scores_df, row_id_column, "left")
    )
    return joined_df.withColumns(totals).drop(row_id_column, rare_scores_column)


def _get_rare_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return a document count that at most `max_pairs` pairs exceed, or 0 if all pairs fit."""
    histogram = counts_df.groupBy(F.length(F.bin("documents"))).count().collect()
    for bit_length, num_pairs in sorted(histogram, reverse=True):
        if (max_pairs := max_pairs - num_pairs) < 0:
            return (1 << bit_length) - 1
    return 0


def _summarize_alignments(alignments):
    summaries = []
    row_offsets = flat(alignments.field("a_ids")).offsets[:-1]
    batch_starts = np.unique(row_offsets // _TOKENS_PER_BATCH, return_index=True)[
        1
    ].tolist()
    for start, end in pairwise([*batch_starts, len(alignments)]):
        arrays = [
            alignments[start:end].field(name)
            for name in ("a_ids", "b_ids", "a_sizes", "b_sizes")
        ]
        lengths = [pc.list_value_length(array).cast(pa.int64()) for array in arrays[:3]]
        columns = [*lengths, _hash_groups(*arrays), *_count_links(*arrays)]
        summaries.append(pa.StructArray.from_arrays(columns, list(_LINK_FIELD_TYPES)))
    return pa.concat_arrays(summaries)


def _hash_groups(a_ids, b_ids, a_sizes, b_sizes) -> pa.Array:
    sizes = np.column_stack([flat(a_sizes).values, flat(b_sizes).values]).ravel()
    is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    offsets = sizes_to_offsets(sizes)
    ids = np.empty(len(is_b), np.int32)
    ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = (
        flat(a_ids).values,
        flat(b_ids).values,
    )
    lookup_indices = ids * len(_SEPARATORS)
    lookup_indices[offsets[1::2] - 1] += _SEPARATORS.index("|")
    lookup_indices[offsets[2::2] - 1] += _SEPARATORS.index(";")
    id_strings = _build_id_strings(int(ids.max(initial=0)).bit_length()).take(
        lookup_indices
    )
    row_offsets = np.frombuffer(id_strings.buffers()[1], np.int64)[
        offsets[2 * flat(a_sizes).offsets]
    ]
    serialized_rows = (
        id_strings.buffers()[2][start:end]
        for start, end in pairwise(row_offsets.tolist())
    )
    return pa.array(
        [hashlib.sha256(row[:-1]).hexdigest() if row else "" for row in serialized_rows]
    )


@cache
def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every id of up to `bits` bits in decimal, once per trailing separator."""
    id_strings = [
        f"{token_id}{separator}"
        for token_id in range(1 << bits)
        for separator in _SEPARATORS
    ]
    return pa.array(id_strings, pa.large_string())


def _count_links(a_ids, b_ids, a_sizes, b_sizes) -> tuple[pa.ListArray, pa.ListArray]:
    (a_tokens, a_offsets), a_counts = _deduplicate_group_ids(
        flat(a_ids).values, flat(a_sizes).values
    )
    (b_tokens, b_offsets), b_counts = _deduplicate_group_ids(
        flat(b_ids).values, flat(b_sizes).values
    )
    row_indices = np.repeat(
        np.arange(len(a_ids)), np.diff(a_offsets[flat(a_sizes).offsets])
    )
    group_indices = np.repeat(np.arange(len(a_offsets) - 1), np.diff(a_offsets))

    fanout = np.diff(b_offsets)[group_indices]
    a_indices = np.repeat(np.arange(len(a_tokens)), fanout)
    b_indices = (
        np.arange(len(a_indices))
        + (b_offsets[group_indices] - sizes_to_offsets(fanout)[:-1])[a_indices]
    )
    keys = ((row_indices << ID_BITS | a_tokens) << ID_BITS)[a_indices] | b_tokens[
        b_indices
    ]

    order = np.argsort(keys)
    keys = keys[order]
    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    link_counts = segment_sums(
        (a_counts[a_indices] * b_counts[b_indices])[order],
        np.append(key_starts, len(keys)),
    )
    keys = keys[key_starts]
    offsets = np.searchsorted(keys, np.arange(len(a_ids) + 1) << 2 * ID_BITS)
    return to_list_array(keys & ((1 << 2 * ID_BITS) - 1), offsets), to_list_array(
        link_counts, offsets
    )


def _deduplicate_group_ids(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[FlatListArray, np.ndarray]:
    """Return one side's ids by group and the count of each. Only large groups are deduplicated."""
    if ids.max(initial=0) >> ID_BITS:
        raise ValueError(f"Token ids must be below {1 << ID_BITS}.")
    offsets = sizes_to_offsets(sizes)
    counts = np.ones(len(ids), np.int64)
    large_group_indices = np.flatnonzero(
        np.repeat(sizes >= _LARGE_GROUP_THRESHOLD, sizes)
    )
    keys = (
        np.searchsorted(offsets, large_group_indices, "right") << ID_BITS
        | ids[large_group_indices]
    )
    _, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    counts[large_group_indices] = 0
    counts[large_group_indices[first_indices]] = key_counts
    keep_mask = counts > 0
    return (
        FlatListArray(ids[keep_mask], sizes_to_offsets(keep_mask)[offsets]),
        counts[keep_mask],
    )


def _score_frequent_pairs(
    pairs: FlatListArray,
    counts: np.ndarray,
    frequent_pairs: np.ndarray,
    doc_counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.StructArray:
    """Sum each row's scores over `frequent_pairs`, returning its unmatched links in the `rest` field."""
    indices = np.searchsorted(frequent_pairs, pairs.values)
    is_match = indices < len(frequent_pairs)
    is_match[is_match] = frequent_pairs[indices[is_match]] == pairs.values[is_match]
    indices = indices[is_match]
    matched_counts = counts[is_match]
    offsets = sizes_to_offsets(is_match)[pairs.offsets]
    terms = (
        matched_counts,
        matched_counts * is_best[indices],
        matched_counts * doc_counts[indices],
    )
    unmatched = [pairs.values[~is_match], counts[~is_match]]
    rare_links = to_list_array(
        pa.StructArray.from_arrays(unmatched, ["pair", "times"]),
        pairs.offsets - offsets,
    )
    sums = [segment_sums(term, offsets) for term in terms]
    return pa.StructArray.from_arrays([*sums, rare_links], [*SCORES, "rest"])

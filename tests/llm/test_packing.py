"""Tests for sum-of-squares bin packing and the document-to-sequence round trip."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from sitegauge.llm import queries
from sitegauge.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    pack_sum_of_squares,
)
from sitegauge.llm.tokens import ID_TYPE
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import make_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_sum_of_squares_packing(lengths, capacity):
    gaps, offsets = [], []

    def placement_cost(bin_index, length):
        new_gaps = [gap - length * (i == bin_index) for i, gap in enumerate(gaps)]
        return (
            sum(count**2 for gap, count in Counter(new_gaps).items() if gap),
            gaps[bin_index],
        )

    for length in lengths:
        if all(gap < length for gap in gaps):
            gaps.append(capacity)
        candidate_bins = [
            bin_index for bin_index, gap in enumerate(gaps) if gap >= length
        ]
        best_bin = min(
            candidate_bins, key=lambda bin_index: placement_cost(bin_index, length)
        )
        offsets.append(capacity - gaps[best_bin])
        gaps[best_bin] -= length
    return offsets


def check_sequence_sizes(rows):
    """Assert that each sequence's chunks are contiguous and return the token count per sequence."""
    sizes = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


def test_each_placement_minimizes_sum_of_squared_gap_counts():
    lengths = random.Random(1).choices(range(1, 13), k=200)
    assert pack_sum_of_squares(lengths, 12)[
        1
    ].tolist() == reference_sum_of_squares_packing(lengths, 12)


def test_prefers_common_gap_size_over_tighter_rare_one():
    sequences, offsets = pack_sum_of_squares([7, 6, 6, 6, 2], 10)
    assert (sequences[-1], offsets[-1]) == (3, 6)


def test_grouped_packing_is_tight_and_independent_of_partitioning(spark, cluster_like):
    rng = random.Random(2)
    rows = [(n, 0, rng.randint(1, 60)) for n in range(2000)] + [(7, 1, 10)] * 1000
    chunks_df = make_df(spark, PIECES_SCHEMA, rows)
    first, second = (
        sorted(pack_chunks(df, 100, group_rows=500).collect())
        for df in (chunks_df, chunks_df.repartition(5))
    )
    sizes = check_sequence_sizes(first)
    assert first == second and len(first) == 3000 and max(sizes) <= 100
    assert len(sizes) <= sum(sizes) / 100 + 6


def test_only_long_documents_are_split_and_only_first_chunk_is_partial(
    spark, tokenizer_file
):
    docs = make_documents_df(spark, [" a" * n_words for n_words in (3, 4, 7, 9)])
    lengths = defaultdict(list)
    for row in (
        chunk_documents(docs, tokenizer_file, capacity=4).orderBy("piece").collect()
    ):
        assert row.start == sum(lengths[row.doc_id])
        lengths[row.doc_id].append(row.length)
    assert lengths == {0: [4], 1: [1, 4], 2: [4, 4], 3: [2, 4, 4]}


def test_edge_case_documents_round_trip_through_sequences(
    odd_documents, tokenizer_file, library_ids
):
    packed_df = pack_chunks(chunk_documents(odd_documents, tokenizer_file))
    assembled = assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in assembled}
    restored = []
    for row in packed_df.orderBy("doc_id", "piece").collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length].tolist()
        restored += [restored.pop() + ids if row.piece else ids]
    assert sorted(restored) == sorted(
        [*library_ids(row[1]), 0] for row in EDGE_CASE_DOCUMENTS
    )


def test_invalid_lengths_and_empty_inputs(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (None, None, 10)]
    chunks_df = add_conflicting_columns(make_df(spark, PIECES_SCHEMA, rows))
    offsets = {row.length: row.offset for row in pack_chunks(chunks_df, 10).collect()}
    assert offsets == {None: None, 0: None, 11: None, 10: 0}
    assert pack_chunks(chunks_df.limit(0)).count() == 0


def test_packed_sequences_query_is_near_optimal(spark, medium_data, library_ids):
    rows = queries.packed_sequences(spark, medium_data).collect()
    ids = {
        r["doc_id"]: [*library_ids(r["text"]), 0]
        for r in read_table_rows(medium_data, "documents")
    }
    for row in rows:
        chunk = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert row.ids_crc32 == zlib.crc32(chunk.tobytes())
    sizes = check_sequence_sizes(rows)
    assert sum(sizes) == sum(map(len, ids.values())) and max(sizes) <= 2048
    assert len(sizes) <= 1.005 * sum(sizes) / 2048

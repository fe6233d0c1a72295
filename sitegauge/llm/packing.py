"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

Let N(g) be the number of open sequences with a gap of g tokens. Each chunk is placed to minimize
the sum of all N(g) squared, which keeps gaps of every size available for later chunks
(Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", JACM 2006).

The corpus is finite and known in advance, so chunks are packed longest first, and a new sequence
is opened only when a chunk does not fit in any open one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric
from sitegauge.llm.texts import (
    add_package_to_worker_path,
    make_temp_column_name,
    with_text_columns,
)
from sitegauge.llm.tokens import ID_TYPE, encode_in_chunks, broadcast_vocabulary
from sitegauge.operators.ordering import OrderedGroups

SEQUENCE_TOKENS = 2048

# Maximum chunks packed together by one task. Each group leaves about one sequence partially filled.
GROUP_ROWS = 32_768


def chunk_documents(
    docs_df: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append `eos_token_id`, and return (id, piece, start, length, ids) chunks.

    Only documents longer than `capacity` are split, and every chunk but the first is full. `ids`
    holds little-endian unsigned 32-bit integers. A null or empty text yields only `eos_token_id`.
    Every row is treated as a document, even if its id is null or duplicated, and empty input gives
    empty output. Other columns are ignored.
    """
    load_vocabulary = broadcast_vocabulary(docs_df.sparkSession, tokenizer)
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def chunk_texts(
        texts: list[str],
    ) -> Iterator[tuple[list[tuple[int, int, int, bytes]]]]:
        vocabulary = load_vocabulary()
        for text in texts:
            ids = b"".join([*encode_in_chunks(vocabulary, text), eos_bytes])
            ends = range(len(ids) // id_size, 0, -capacity)[::-1]
            spans = enumerate(zip([0, *ends], ends))
            yield (
                [
                    (i, start, end - start, ids[start * id_size : end * id_size])
                    for i, (start, end) in spans
                ],
            )

    texts_df = docs_df.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    chunked_df = with_text_columns(texts_df, "text", schema, chunk_texts)
    return chunked_df.select(F.col("id").alias(id_column), F.inline("pieces"))


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    length_column: str = "length",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` in that sequence, contiguous from 0.

    Chunks are sorted by length and assigned round-robin to groups of at most `group_rows`, so every
    group has the same length distribution. Only lengths are shuffled to the packing tasks. Ties are
    broken by `key_columns`, which makes the packing independent of input partitioning.

    Every row is kept and packed, including duplicates. A row whose length is null or not between 1
    and `capacity` cannot be packed and gets nulls. Empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    add_package_to_worker_path(chunks_df.sparkSession)
    row_id_column = make_temp_column_name("row")
    is_packable = F.col(length_column).between(1, capacity)
    indexed_df = chunks_df.drop("sequence_id", "offset").withColumn(
        row_id_column, F.monotonically_increasing_id()
    )
    materialized_df, packable_count = materialize_with_metric(
        indexed_df, F.count_if(is_packable)
    )
    lengths_df = materialized_df.filter(is_packable).select(
        F.lit(0).alias("deck"),
        F.col(length_column).cast("long").alias("length"),
        F.struct(*key_columns).alias("key"),
        row_id_column,
    )
    ranked_df = (
        OrderedGroups(lengths_df, ["deck"], ["length", "key", row_id_column])
        .with_numbers("place")
        .rows
    )
    group_id = F.col("place") % max(1, -(-packable_count // group_rows))

    def pack_group(group_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "descending")])
        sequence_ids, offsets = pack_sum_of_squares(
            table["length"].to_pylist(), capacity
        )
        sequence_ids += group_key[0].as_py() * group_rows
        return pa.table(
            {
                row_id_column: table[row_id_column],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments_df = (
        ranked_df.select(group_id.alias("group"), "place", "length", row_id_column)
        .groupBy("group")
        .applyInArrow(
            pack_group, f"{row_id_column} long, sequence_id long, offset long"
        )
    )
    return materialized_df.join(assignments_df, row_id_column, "left").drop(
        row_id_column
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in order and return their sequence ids and offsets. Ties go to the tightest fit."""
    gap_counts = np.zeros(capacity, np.int64)
    open_by_gap = [[] for _ in range(capacity)]
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths):
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if gaps.size:
            # The old gap's count drops by 1 and the new gap's rises by 1, unless the sequence fills up.
            cost_deltas = (1 - 2 * gap_counts[gaps]) + (
                2 * gap_counts[gaps - length] + (gaps > length)
            )
            gap = gaps[cost_deltas.argmin()]
            sequence_id = open_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, sequence_id = capacity, num_sequences
            num_sequences += 1
        if gap > length:
            open_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build training rows (sequence_id, ids, offsets), where `offsets` are the chunk start positions."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_chunks["ids"],
        F.lit(b""),
        lambda acc, chunk_ids: F.concat(acc, chunk_ids),
    )
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(concatenated_ids.alias("ids"), sorted_chunks["offset"].alias("offsets"))
    )

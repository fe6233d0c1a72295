"""Token alignment between two tokenizers, for transferring labels or logits between models.

Both token sequences decode to the same bytes, so each maps to a sorted list of end offsets. Their
shared offsets split both into *groups*: the smallest spans that start and end on a token boundary
in both. The texts in a batch are concatenated and aligned with a single galloping intersection.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sitegauge.llm.galloping import rank_run_ends
from sitegauge.llm.lists import to_list_array, flat
from sitegauge.llm.spellers import (
    VOCABULARY_LOADERS,
    SpacePrefixedTexts,
    ByteMappedVocabulary,
    load_speller,
)
from sitegauge.llm.texts import compute_text_struct

_FIELDS = ["a_ids", "b_ids", "a_sizes", "b_sizes", "first_b", "last_b"]

# Aligning a text takes tens of times its size in memory.
_SLICE_BYTES = 2 << 20


def align_tokens(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, text_column: str = "text"
) -> DataFrame:
    """Add an `alignment` struct with each text's token ids from two tokenizers and their alignment.

    - `a_ids` and `b_ids` encode the space-prefixed text. Special tokens are treated as plain text.
    - `a_sizes` and `b_sizes` hold the number of A and B tokens in each group.
    - `first_b` and `last_b` are the indices of the first and last B token overlapping each A token.

    Each tokenizer is a path to a byte-level `tokenizers` file, or to a `sentencepiece` model that
    adds the leading space itself. All six arrays are empty if the text is null or empty, or does
    not round-trip through both tokenizers. Every row is kept and encoded without truncation, so
    duplicate rows get identical results and empty input gives empty output. An existing `alignment`
    column is replaced.
    """
    spark = docs.sparkSession
    paths = [Path(tokenizer_a), Path(tokenizer_b)]
    if unsupported := [path for path in paths if path.suffix not in VOCABULARY_LOADERS]:
        raise ValueError(
            f"A tokenizer file must end in {' or '.join(VOCABULARY_LOADERS)}: {unsupported[0]}"
        )
    broadcast_files = spark.sparkContext.broadcast(
        [(path.suffix, path.read_bytes()) for path in paths]
    )

    def align_batch(texts: list[str]) -> pa.Array:
        return _align(
            SpacePrefixedTexts(texts),
            *(load_speller(*file) for file in broadcast_files.value),
        )

    schema = StructType.fromDDL(", ".join(f"{name} array<int>" for name in _FIELDS))
    alignment = compute_text_struct(
        spark, text_column, schema, align_batch, _SLICE_BYTES
    )
    return docs.withColumn("alignment", alignment)


def _align(
    texts: SpacePrefixedTexts,
    a_vocab: ByteMappedVocabulary,
    b_vocab: ByteMappedVocabulary,
) -> pa.StructArray:
    a_ids, b_ids = a_vocab.encode(texts), b_vocab.encode(texts)
    is_lossless = pc.and_(a_ids.is_valid(), b_ids.is_valid())
    a_ids, b_ids = (
        pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in (a_ids, b_ids)
    )
    (a_tokens, a_offsets), (b_tokens, b_offsets) = flat(a_ids), flat(b_ids)

    last_b, is_group_end = rank_run_ends(
        np.cumsum(a_vocab.sizes[a_tokens]), np.cumsum(b_vocab.sizes[b_tokens])
    )
    first_b = np.append(0, last_b + is_group_end)[:-1]
    group_ends = np.flatnonzero(is_group_end)
    group_offsets = np.searchsorted(group_ends, a_offsets)
    b_row_starts = np.repeat(b_offsets[:-1], np.diff(a_offsets))

    group_sizes = (
        np.diff(ends, prepend=-1).astype(np.int32)
        for ends in (group_ends, last_b[group_ends])
    )
    overlap_bounds = (
        (indices - b_row_starts).astype(np.int32) for indices in (first_b, last_b)
    )
    columns = [to_list_array(sizes, group_offsets) for sizes in group_sizes]
    columns += [to_list_array(bounds, a_offsets) for bounds in overlap_bounds]
    return pa.StructArray.from_arrays([a_ids, b_ids, *columns], _FIELDS)

"""Token ids and counts for texts of any length, identical to those from a single tokenizer call.

A tokenizer needs on the order of a hundred bytes of memory per character, so very long texts are
encoded in overlapping chunks. Tokens at the edges of a chunk may be wrong, so two chunks are
spliced only at a *stable boundary* that both contain in their overlap, away from the edges:

- With `tokenizers`, where the pre-tokenizer starts a word. It scans from left to right, and no
  token spans two words. The left chunk shows that a scan of the full text reaches this boundary,
  and any scan that reaches it continues identically, regardless of where it started.
- With `sentencepiece`, between two characters that are not adjacent in any vocabulary piece.
  No merge can cross that boundary, regardless of context.

If the overlap has no such boundary, it is widened until it does or a single chunk covers both.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitegauge.llm.byte_pairs import build_fast_encoder
from sitegauge.llm.texts import with_text_columns

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Token ids are passed around as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_UP_TO_LAST_SPACE = re.compile(r"(?s).* (?<=\S )")

# Maximum span of a pre-tokenizer lookahead or a normalizer rule, plus a safety margin.
_EDGE_CHARS = 16


class _Chunk(NamedTuple):
    """An encoded text chunk. `boundaries` maps (text position, next id) to a byte offset in `ids`."""

    start: int
    end: int
    ids: bytes
    boundaries: dict[tuple[int, int], int]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class JsonVocabulary:
    """Wraps a `tokenizers` file, with truncation, padding and special token insertion disabled."""

    def __init__(self, content: bytes):
        overrides = {"post_processor": None, "truncation": None, "padding": None}
        config = json.loads(content) | overrides
        added_tokens = config.get("added_tokens") or []
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._quick = build_fast_encoder(config, self._tokenizer)
        self.edge_chars = _EDGE_CHARS + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        self.parts_at_spaces = self._quick is not None

    def ids(self, text: str) -> bytes:
        """Return the packed token ids of the full text."""
        if self._quick and self._quick.takes(text):
            return _pack_ids(self._quick.encode(text))
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def chunk(self, text: str, start: int, end: int, overlap: int) -> _Chunk:
        """Encode `text[start:end]`, recording at least the boundaries within `overlap` of either end.

        Offsets are expensive to compute, so they are skipped for whole words in the middle. The
        last word may be truncated, so its start is not recorded as a boundary.
        """
        head_end = self._quick and _SPACE_AFTER_WORD.search(text, start + overlap, end)
        middle = head_end and _UP_TO_LAST_SPACE.match(
            text, head_end.start(), max(0, end - overlap)
        )
        middle_span = [middle.start(), middle.end() - 1] if middle else []
        ids, boundaries = b"", {}
        for span_start, span_end in pairwise([start, *middle_span, end]):
            if [span_start, span_end] == middle_span:
                ids += self.ids(text[span_start:span_end])
                continue
            encoded = self._tokenizer.encode(
                text[span_start:span_end], add_special_tokens=False
            )
            span_ids, offsets = encoded.ids, encoded.offsets
            for i in np.flatnonzero(np.diff(encoded.word_ids, prepend=-1))[
                :-1
            ].tolist():
                boundaries[span_start + offsets[i][0], span_ids[i]] = (
                    len(ids) + i * ID_TYPE.itemsize
                )
            ids += _pack_ids(span_ids)
        return _Chunk(start, end, ids, boundaries)


class SentencePieceVocabulary:
    """Wraps a `sentencepiece` model, without adding BOS or EOS tokens."""

    edge_chars = _EDGE_CHARS

    def __init__(self, content: bytes):
        model = self._model = SentencePieceProcessor(model_proto=content)
        self._pieces = [
            (
                ""
                if model.is_byte(token_id) or model.is_unknown(token_id)
                else model.id_to_piece(token_id)
            )
            for token_id in range(model.get_piece_size())
        ]
        self._neighbours = {
            pair for piece in self._pieces for pair in zip(piece, piece[1:])
        }
        self.parts_at_spaces = all(
            pair[0] == "▁" for pair in self._neighbours if pair[1] == "▁"
        )

    def ids(self, text: str) -> bytes:
        """Return the packed token ids of the full text."""
        return _pack_ids(self._model.encode(text))

    def chunk(self, text: str, start: int, end: int, overlap: int) -> _Chunk:
        """Encode `text[start:end]`, recording all boundaries regardless of `overlap`."""
        encoded = self._model.encode(text[start:end], out_type="offset_mapping")
        ids, offsets = encoded["ids"], encoded["offsets"]
        pieces = [self._pieces[token_id] for token_id in ids]
        boundaries = {
            (start + offsets[i][0], ids[i]): i * ID_TYPE.itemsize
            for i, (prev_piece, next_piece) in enumerate(zip(pieces, pieces[1:]), 1)
            if prev_piece
            and next_piece
            and (prev_piece[-1], next_piece[0]) not in self._neighbours
        }
        return _Chunk(start, end, _pack_ids(ids), boundaries)


Vocabulary = JsonVocabulary | SentencePieceVocabulary
_VOCABULARY_BY_EXTENSION = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer file and return a vocabulary loader. Executors need no access to `path`."""
    suffix = Path(path).suffix
    if suffix not in _VOCABULARY_BY_EXTENSION:
        raise ValueError(
            f"A tokenizer file must end in {' or '.join(_VOCABULARY_BY_EXTENSION)}: {path}"
        )
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: load_vocabulary(suffix, content.value)


@lru_cache(maxsize=1)
def load_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    """Load a vocabulary from a file's `content`, cached across tasks in each worker."""
    return _VOCABULARY_BY_EXTENSION[suffix](content)


def encode_in_chunks(
    vocabulary: Vocabulary,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Iterator[bytes]:
    """Yield the packed token ids of the full text, one segment at a time between splice points."""
    if len(text) <= chunk_chars:
        yield vocabulary.ids(text)
        return
    left, cursor = vocabulary.chunk(text, 0, chunk_chars, overlap_chars), 0
    overlap = overlap_chars
    while left.end < len(text):
        start = max(left.start, left.end - overlap)
        right = vocabulary.chunk(
            text, start, left.end + max(chunk_chars, overlap), overlap
        )
        safe_range = range(
            start + vocabulary.edge_chars, left.end - vocabulary.edge_chars
        )
        shared_boundaries = left.boundaries.keys() & right.boundaries.keys()
        splice_points = [
            key
            for key in shared_boundaries
            if key[0] in safe_range and left.boundaries[key] >= cursor
        ]
        if splice_points:
            yield left.ids[cursor : left.boundaries[max(splice_points)]]
            left, cursor, overlap = (
                right,
                right.boundaries[max(splice_points)],
                overlap_chars,
            )
        else:
            left, overlap = right if start == left.start else left, max(1, 4 * overlap)
    yield left.ids[cursor:]


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_tokens`, the exact count using the `tokenizer` file, and `n_chunks`, the chunks spliced.

    No special tokens are added, and special token strings in a text get the library's default
    handling. Every row is kept, and null or empty texts have 0 tokens. Duplicate rows get identical
    results, and empty input gives empty output. Existing columns with the same names are replaced.
    """
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def count_batch(texts: list[str]) -> Iterator[tuple[int, int]]:
        vocabulary = get_vocabulary()
        for text in texts:
            sizes = [
                len(segment)
                for segment in encode_in_chunks(
                    vocabulary, text, chunk_chars, overlap_chars
                )
            ]
            yield sum(sizes) // ID_TYPE.itemsize, len(sizes)

    return with_text_columns(
        docs, text_column, "n_tokens long, n_chunks int", count_batch
    )

"""Tests that chunked encoding matches encoding the whole text with the tokenizer library."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitegauge.llm import queries
from sitegauge.llm.byte_pairs import build_fast_encoder
from sitegauge.llm.tokens import (
    ID_TYPE,
    count_tokens,
    encode_in_chunks,
    load_vocabulary,
    tokenizer_path,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCUMENTS, read_table_rows

# Synthetic fragments whose tokenization at the boundaries depends on the surrounding text.
FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\r\n",
    "\u00a0",
    "\x1c",
    "'",
    "'ll",
    "s",
    " the",
    "Hello",
    "12345",
]
FRAGMENTS += [
    "...",
    "é",
    "e\u0301",
    "漢字",
    "🙂",
    "<|endoftext|>",
    "<|end",
    "a" * 90,
    " " * 70,
]
FRAGMENTS += [" Straße", " мир", ",", "?", " í"]


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def encoders(request):
    """Return a vocabulary and the library's encode function for the same tokenizer file."""
    path = Path(tokenizer_path(request.param))
    vocabulary = load_vocabulary(path.suffix, path.read_bytes())
    if path.suffix == ".model":
        return vocabulary, SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return vocabulary, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_chunked_ids(vocabulary, text, *sizes):
    return np.frombuffer(
        b"".join(encode_in_chunks(vocabulary, text, *sizes)), ID_TYPE
    ).tolist()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=30),
    st.integers(1, 200),
    st.integers(0, 99),
)
def test_chunked_encoding_matches_library_for_any_size_and_overlap(
    encoders, fragments, chunk_size, overlap
):
    (vocabulary, library_ids), text = encoders, "".join(fragments)
    assert encode_chunked_ids(vocabulary, text, chunk_size, overlap) == library_ids(
        text
    )
    assert encode_chunked_ids(vocabulary, text) == library_ids(text)


def test_fast_encoder_matches_library_on_all_supported_characters(
    tokenizer_file, library_ids
):
    config = json.loads(Path(tokenizer_file).read_bytes())
    fast_encoder = build_fast_encoder(config, Tokenizer.from_file(tokenizer_file))
    chars = list(
        filter(fast_encoder.takes, map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    )
    text = "".join(f"{char}'s 1{char}2\n\n{char}" for char in chars)
    assert len(chars) > 50_000 and fast_encoder.encode(text) == library_ids(text)


def test_fast_encoder_is_not_built_for_vocabulary_with_unreachable_token(
    tokenizer_file,
):
    config = json.loads(Path(tokenizer_file).read_bytes())
    config["model"]["vocab"]["eee"] = 60_000
    config["model"]["merges"].append(["e", "ee"])
    assert build_fast_encoder(config, Tokenizer.from_str(json.dumps(config))) is None


def test_overlaps_widen_only_where_alignment_fails(encoders, monkeypatch):
    (vocabulary, library_ids), sizes = encoders, []
    encode_chunk = vocabulary.chunk

    def spy_encode_chunk(text, start, end, overlap):
        sizes.append(end - start)
        return encode_chunk(text, start, end, overlap)

    monkeypatch.setattr(vocabulary, "chunk", spy_encode_chunk)
    text = f"{LONG_TEXT[:20_000]} {'a' * 2501} {LONG_TEXT[:20_000]}"
    assert encode_chunked_ids(vocabulary, text, 1000, 100) == library_ids(text)
    assert sizes[1] == sizes[-1] == 1100 and 1100 < max(sizes) < len(text)


def test_token_counts_query_matches_library(spark, medium_data, library_ids):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_data, "documents")
    }
    rows = queries.document_token_counts(spark, medium_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_tokens = len(library_ids(texts[row.doc_id]))
        assert row[1:4] == (len(texts[row.doc_id].encode()), n_tokens, n_tokens > 1024)


def test_edge_case_rows_and_empty_inputs(odd_documents, tokenizer_file, library_ids):
    rows = count_tokens(odd_documents, tokenizer_file).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert row.n_tokens == len(library_ids(row.text))
        assert (row.n_chunks > 1) == (row.text == LONG_TEXT)
    assert count_tokens(odd_documents.limit(0), tokenizer_file).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tokenizer_file, library_ids
):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert count_tokens(docs, tokenizer_file).select("n_tokens").first()[0] == len(
        library_ids("a\ufffdb")
    )

"""Tests for aligning two tokenizers, against a brute-force reference using the libraries' ids."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sitegauge.llm import queries
from sitegauge.llm.galloping import galloping_search, rank_run_ends
from sitegauge.llm.recipe import OTHER_TOKENIZER_FILE, TOKENIZER_FILE
from sitegauge.llm.token_alignment import align_tokens
from sitegauge.llm.token_links import (
    SCORES,
    extract_document_links,
    count_token_pairs,
    score_links,
)
from sitegauge.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SENTENCE,
    make_documents_df,
    get_physical_plan,
    read_table_rows,
)

# Synthetic texts: special tokens, whitespace, rare bytes, and U+2581, which SentencePiece loses.
ADVERSARIAL_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces ",
    "<|endoftext|> <s></s><unk> <0x41>",
    "a\x00b\r\n\t\n",
    "日本語のテキスト 🙂🙂 ﬁ①",
    "lower▁block",
    "=" * 999,
    "ab" * 700,
    "1234567 3.14",
    SENTENCE,
    SENTENCE,
]


def files():
    return tokenizer_path(TOKENIZER_FILE), tokenizer_path(OTHER_TOKENIZER_FILE)


@cache
def libraries():
    byte_level = Tokenizer.from_file(files()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=files()[1])


def spans(text):
    """Return each tokenizer's tokens as (id, start byte, end byte) tuples."""
    byte_level, sentencepiece = libraries()
    if not text or "▁" in text:
        return [], []
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    b = sentencepiece.encode(text)
    b_sizes = [
        (
            1
            if sentencepiece.is_byte(token_id)
            else len(sentencepiece.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b
    ]
    sides = ((a.ids, list(map(len, a.tokens))), (b, b_sizes))
    return [
        list(zip(ids, accumulate(sizes, initial=0), accumulate(sizes)))
        for ids, sizes in sides
    ]


def groups_of(text):
    sides = spans(text)
    common_ends = {end for *_, end in sides[0]} & {end for *_, end in sides[1]}
    groups = [([], []) for _ in common_ends]
    for side, tokens in enumerate(sides):
        group_index = 0
        for token, _, end in tokens:
            groups[group_index][side].append(token)
            group_index += end in common_ends
    return groups


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def compute_alignment_scores(corpus):
    """Return (n_links, n_best, count_sum) for each document, given its alignment groups."""
    links = [
        [pair for group in groups for pair in product(*group)] for groups in corpus
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            len(doc_links),
            sum(counts[p] == max_counts[p[0]] for p in doc_links),
            sum(counts[p] for p in doc_links),
        )
        for doc_links in links
    ]


@pytest.mark.parametrize("lane_values", [1, 3, 128])
def test_galloping_search_matches_binary_search(lane_values):
    rng = np.random.default_rng(lane_values)
    for n_needles, haystack_size in product([0, 1, 7, 500], [0, 1, 600, 50_000]):
        needles, haystack = (
            np.sort(rng.integers(0, 60_000, size))
            for size in (n_needles, haystack_size)
        )
        assert (
            galloping_search(needles, haystack, lane_values).tolist()
            == haystack.searchsorted(needles).tolist()
        )


def test_intersection_is_correct_whichever_list_is_shorter():
    rng = random.Random(1)
    for sizes in product([0, 3, 400, 900], repeat=2):
        a, b = (
            np.array([*sorted(rng.sample(range(1, 999), size)), 999]) for size in sizes
        )
        ranks, is_common = rank_run_ends(a, b)
        assert ranks.tolist() == [(b < end).sum() for end in a]
        assert is_common.tolist() == [end in b for end in a]


@pytest.mark.parametrize("order", [1, -1])
def test_groups_and_overlaps_match_brute_force_in_both_directions(spark, order):
    rng = random.Random(2)
    fragments = [*"ab.1'é \n\t\xa0\u3000", " ", " ", "'s", "the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    docs = (
        make_documents_df(spark, ADVERSARIAL_TEXTS)
        .coalesce(2)
        .union(make_documents_df(spark, random_texts).coalesce(1))
    )
    aligned_df = align_tokens(docs, *files()[::order])
    for row in aligned_df.select("text", "alignment.*").collect():
        a, b = spans(row.text)[::order]
        assert (row.a_ids, row.b_ids) == (
            [token_id for token_id, *_ in a],
            [token_id for token_id, *_ in b],
        )
        sizes = [tuple(map(len, group[::order])) for group in groups_of(row.text)]
        assert list(zip(row.a_sizes, row.b_sizes)) == sizes
        overlaps = [
            [
                i
                for i, (_, b_start, b_end) in enumerate(b)
                if b_start < a_end and a_start < b_end
            ]
            for _, a_start, a_end in a
        ]
        assert list(zip(row.first_b, row.last_b)) == [
            (indices[0], indices[-1]) for indices in overlaps
        ]
    assert "Exchange" not in get_physical_plan(aligned_df)


@pytest.mark.parametrize("max_pairs", [0, 20, 10**6])
def test_scores_are_independent_of_broadcast_limit(spark, cluster_like, max_pairs):
    aligned_df = align_tokens(
        make_documents_df(spark, ADVERSARIAL_TEXTS).coalesce(3), *files()
    )
    links_df = aligned_df.select("doc_id", extract_document_links().alias("links"))
    assert get_physical_plan(links_df).count("ArrowEvalPython") == 1
    scored_df = score_links(links_df, max_pairs=max_pairs)
    assert scored_df.orderBy("doc_id").select(
        *SCORES
    ).collect() == compute_alignment_scores(map(groups_of, ADVERSARIAL_TEXTS))
    assert ("Join" in get_physical_plan(scored_df)) == (max_pairs < 10**6)


def test_large_group_is_counted_without_materializing_its_links(spark):
    token_ids = F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda x: x % 2)
    sizes = F.array(F.lit(200_000))
    columns = {
        "a_ids": token_ids,
        "b_ids": token_ids,
        "a_sizes": sizes,
        "b_sizes": sizes,
    }
    aligned_df = spark.range(1).withColumns(columns)
    links_df = aligned_df.select(
        extract_document_links(F.struct(*columns)).alias("links")
    )
    assert score_links(links_df).select(*SCORES).collect() == [(200_000**2,) * 3]
    counts = count_token_pairs(links_df).drop("pair").collect()
    assert sorted(counts) == [(a, b, 1, True) for a, b in product([0, 1], repeat=2)]


def test_token_alignments_query_matches_brute_force(spark, small_data):
    documents = read_table_rows(small_data, "documents")
    corpus = [groups_of(row["text"]) for row in documents]
    expected = [
        (
            row["doc_id"],
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            *scores,
            hashlib.sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for row, groups, scores in zip(
            documents, corpus, compute_alignment_scores(corpus)
        )
    ]
    actual = queries.document_token_alignments(spark, small_data).collect()
    assert sorted(actual) == sorted(expected)


def test_edge_case_rows_and_empty_inputs(odd_documents):
    def align_and_score(docs):
        docs = docs.withColumnsRenamed(
            {"row": "alignment", "count": "n_best", "path": "pair"}
        )
        return score_links(
            align_tokens(docs, *files()).withColumn("links", extract_document_links())
        )

    texts = [row[1] for row in EDGE_CASE_DOCUMENTS]
    expected = [
        (t, "extra", *scores)
        for t, scores in zip(texts, compute_alignment_scores(map(groups_of, texts)))
    ]
    actual = (
        align_and_score(odd_documents).select("text", "`with.dot`", *SCORES).collect()
    )
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert align_and_score(odd_documents.limit(0)).count() == 0
    with pytest.raises(ValueError, match="must end in"):
        align_tokens(odd_documents, files()[0], "ranks.tiktoken")

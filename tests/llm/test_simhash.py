"""Tests for SimHash fingerprints, the trie join and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sitegauge.llm import hamming_trie, queries
from sitegauge.llm.components import connected_components
from sitegauge.llm.hamming_trie import find_near_duplicate_edges, find_trie_pairs
from sitegauge.llm.simhash import drop_near_duplicates, fingerprint, simhash_components
from tests.llm.support import LONG_TEXT, SENTENCE, read_table_rows
from tests.support import make_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_near_pairs(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_components(edges):
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def spark_components(edges_df):
    groups = {}
    for node, component in connected_components(edges_df).collect():
        groups.setdefault(tuple(component), set()).add(node)
    return set(map(frozenset, groups.values()))


def generate_clustered_values(count):
    """Generate unsigned 64-bit values clustered around a few centres, including 0 and 2**64 - 1."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(0, 6)) for _ in range(count))
    return sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "a b c d",
        "É\u00a0x\x1cy z w",
        "la " * 9,
        LONG_TEXT,
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_trie_traversal_finds_each_near_pair_once(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_PER_STEP", 100)
    values = generate_clustered_values(600)
    starts = np.array([0])
    ends = np.array([len(values)])
    batches = find_trie_pairs(np.array(values, np.uint64), starts, ends, distance)
    pairs = [(values[a], values[b]) for batch in batches for a, b in zip(*batch)]
    assert sorted(pairs) == find_near_pairs(values, distance)


def test_oversized_subtrees_are_split_without_losing_connectivity(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    values = [
        value - 2**64 * (value >= 2**63) for value in generate_clustered_values(500)
    ]
    df = make_df(spark, "fingerprint bigint", zip(values))
    sizes_df = (
        hamming_trie._partition_into_subtrees(df, 3, 20).groupBy("subtree").count()
    )
    assert sizes_df.agg({"count": "max"}).first()[0] <= 20
    assert spark_components(
        find_near_duplicate_edges(df, 2, 20)
    ) == reference_components(find_near_pairs(values, 2))


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(40)] + [(150, n) for n in range(100, 150)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(110)]
    assert spark_components(
        make_df(spark, "a bigint, b bigint", edges)
    ) == reference_components(edges)


def test_near_duplicate_groups_query_matches_brute_force(spark, medium_data):
    rows = read_table_rows(medium_data, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    canonical_ids = {
        member: min(group) for group in reference_components(edges) for member in group
    }
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", canonical_ids.get(doc_id, doc_id))
        for doc_id in fingerprints
    }
    assert (
        set(map(tuple, queries.near_duplicate_groups(spark, medium_data).collect()))
        == expected
    )


def test_edge_case_rows_and_empty_inputs(odd_documents):
    actual = sorted(
        (row.doc_id or 0, row[2]) for row in simhash_components(odd_documents).collect()
    )
    assert [component for _, component in actual] == [None, 1, 1, 1, 4, 5, 5, 6, 7, 7]
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 4, 5, 6, 7]
    assert drop_near_duplicates(odd_documents.limit(0)).count() == 0


def test_removes_exact_and_near_duplicates(spark):
    texts = [
        SENTENCE,
        SENTENCE.upper(),
        LONG_TEXT,
        f"{LONG_TEXT} and more",
        "something else",
    ]
    docs = make_df(spark, "key bigint, body string", enumerate(texts))
    deduplicated_df = drop_near_duplicates(docs, id_column="key", text_column="body")
    assert sorted(row.key for row in deduplicated_df.collect()) == [0, 2, 4]

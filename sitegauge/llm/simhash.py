"""Near-duplicate detection using SimHash fingerprints.

Texts are read once and only fingerprints are shuffled. Fingerprints are deduplicated before the
similarity search, so any number of exact duplicates adds only one row to it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sitegauge.folders import materialize
from sitegauge.llm.components import connected_components
from sitegauge.llm.hamming_trie import (
    FINGERPRINT_BITS,
    MAX_SUBTREE_ROWS,
    find_near_duplicate_edges,
)
from sitegauge.llm.ids import like, deduplicate_by_id
from sitegauge.llm.texts import split_on_word_boundaries, with_text_columns
from sitegauge.operators.joins import join_by_id, lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_CHUNK_CHARS = 1 << 18


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of `text` as a signed long: the bitwise majority of its XXH64 shingle hashes.

    Ties give a 0 bit. Only A to Z are lowercased, and only ASCII whitespace separates words. A text
    with fewer than `shingle_words` words is one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for _, chunk in split_on_word_boundaries(text, _CHUNK_CHARS):
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        digest = xxh64_intdigest(b" ".join(words), HASH_SEED).to_bytes(8, "little")
    else:
        digest = np.packbits(2 * bit_counts > num_shingles).tobytes()
    return int.from_bytes(digest, "little", signed=True)


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_subtree_rows: int = MAX_SUBTREE_ROWS,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of every row.

    Fingerprints share an edge if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0, which is matched like any other. Duplicate rows are preserved. A row with a null
    id can connect other rows but never supplies the `component_id`. Empty input gives empty output.
    Other columns are ignored, and texts are not truncated.
    """
    hashed_df = with_text_columns(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
        "text",
        "fingerprint long",
        lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
    )
    fingerprints_df = materialize(hashed_df.drop("text"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, max_subtree_rows)
    )
    members_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    connected_df = lookup_join(members_df, min_ids_df, ["component"], "inner").select(
        "fingerprint", "smallest_id"
    )
    component_ids_df = distinct_df.join(connected_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    return lookup_join(
        fingerprints_df, component_ids_df, ["fingerprint"], "inner"
    ).select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows with a null id are dropped and the rest are deduplicated by id. Empty input gives empty output.
    """
    docs = deduplicate_by_id(docs, id_column)
    components_df = simhash_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicate_ids_df = components_df.filter(
        F.col(id_column) != F.col("component_id")
    ).select(id_column)
    return like(docs, join_by_id(docs, duplicate_ids_df, id_column, "left_anti"))

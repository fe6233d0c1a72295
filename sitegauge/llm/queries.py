"""Queries that run each operator on a full table in a data directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm import recipe
from sitegauge.llm.inner_products import top_inner_products
from sitegauge.llm.languages import identify_languages
from sitegauge.llm.licenses import scan_licenses
from sitegauge.llm.main_text import extract_main_text
from sitegauge.llm.neighbours import nearest_neighbours
from sitegauge.llm.packing import chunk_documents, pack_chunks
from sitegauge.llm.recipe import TOKENIZER_FILE, held_out, read
from sitegauge.llm.simhash import simhash_components
from sitegauge.llm.token_alignment import align_tokens
from sitegauge.llm.token_links import SCORES, extract_document_links, score_links
from sitegauge.llm.tokens import count_tokens, tokenizer_path
from sitegauge.llm.toxicity import score_toxicity
from sitegauge.llm.url_filter import filter_urls, fit_url_model, label_by_host_words
from sitegauge.llm.url_rules import Rule
from sitegauge.llm.vectors import is_finite

QUANTIZATION_STEPS = 64
CONTEXT_TOKENS = 1024
MAX_EPOCHS = 2

# DuckDB reference query for `quantized_top_products`.
QUANTIZED_TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

# DuckDB reference query for the rule-based part of `page_url_verdicts`.
URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quantized_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""

    def quantize(x: Column) -> Column:
        return F.when(is_finite(x), F.floor(x.cast("double") * QUANTIZATION_STEPS))

    quantized_df = read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        quantized_df.filter(F.col("vec_id") % 20 == 0), quantized_df, k=20
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences and notices detected in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding."""
    embeddings_df = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % 100 == 0), embeddings_df, k=10
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched lexicon terms."""
    docs_df = read(spark, data_dir, "documents")
    return score_toxicity(docs_df, recipe.fit_corpus_lexicon(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
        "terms",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash_components(read(spark, data_dir, "documents")).withColumn(
        "fingerprint", hex_fingerprint
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs_df = read(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    token_counts_df = count_tokens(docs_df, tokenizer_path(TOKENIZER_FILE))
    return token_counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks"
    )


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per document and epoch in which it is sampled."""
    return recipe.sample_corpus_mix(read(spark, data_dir, "documents"), MAX_EPOCHS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum in place of its token ids."""
    chunks_df = chunk_documents(
        read(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE)
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text extracted from each page."""
    extracted_df = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and the spans of all detected languages."""
    docs_df = read(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, recipe.fit_corpus_language_model(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on spam hostnames."""
    pages_df = read(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_host_words(pages_df, recipe.SPAM_HOST_WORDS))
    verdicts_df = filter_urls(
        pages_df, model, [Rule(*rule) for rule in recipe.URL_RULES]
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "risk")


def document_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how typical the pairings are."""
    tokenizer_paths = map(tokenizer_path, (TOKENIZER_FILE, recipe.OTHER_TOKENIZER_FILE))
    aligned_df = align_tokens(read(spark, data_dir, "documents"), *tokenizer_paths)
    scored_df = score_links(
        aligned_df.select("doc_id", extract_document_links().alias("links"))
    )
    count_columns = ("links.n_a", "links.n_b", "links.n_groups")
    return scored_df.select("doc_id", *count_columns, *SCORES, "links.groups_sha256")

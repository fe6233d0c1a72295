"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labelled documents used to train the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import resolve_output_dir
from sitegauge.llm import recipe
from sitegauge.llm.ids import deduplicate_by_id
from sitegauge.llm.languages import identify_languages
from sitegauge.llm.mixing import select_sampled_documents
from sitegauge.llm.packing import chunk_documents, pack_chunks
from sitegauge.llm.simhash import drop_near_duplicates
from sitegauge.llm.tokens import tokenizer_path
from sitegauge.llm.toxicity import score_toxicity

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Low enough to keep documents with long quotations in another language.
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, scoring the full text without truncation.

    Null and empty texts are kept, as are nulls in other columns. Duplicate rows are kept or dropped
    together. Empty input produces empty output, and extra columns are dropped.
    """
    scored = score_toxicity(docs, recipe.fit_corpus_lexicon(spark, sf_dir))
    return scored.filter(~F.col("is_toxic")).select(*DOCUMENT_COLUMNS)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no clear primary language, including those with no letters.

    Null and empty texts are therefore dropped, while nulls in other columns are kept. Texts are not
    truncated, and duplicate rows are kept or dropped together. Empty input produces empty output,
    and extra columns are dropped.
    """
    labelled = identify_languages(docs, recipe.fit_corpus_language_model(spark, sf_dir))
    return labelled.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest ID. Null IDs are dropped.

    Null and empty texts count as duplicates of each other. Texts are not truncated. Empty input
    produces empty output, and extra columns are dropped.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents for the source mix, using one epoch to avoid reintroducing duplicates.

    Rows with null or empty text or a null ID are dropped, and duplicate IDs count once. A null
    language or source is treated as a regular value. Texts are counted in full, without truncation.
    Empty input produces empty output, and extra columns are dropped.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS), "doc_id").filter(
        F.col("text") != ""
    )
    samples = recipe.sample_corpus_mix(docs, max_epochs=1)
    sampled_docs = select_sampled_documents(
        recipe.with_domain(docs),
        samples,
        recipe.get_mix_level_weights(),
        recipe.MIX_SEED,
    )
    return sampled_docs.select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    All rows are packed, including those with null or duplicate IDs. A null or empty text yields
    only the end token, and long texts are split into as many chunks as needed. Length ties are
    broken by ID. Empty input produces no chunks, and all input columns except `doc_id` are dropped.
    """
    chunks = chunk_documents(docs, tokenizer_path(recipe.TOKENIZER_FILE))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet, under `out_dir` or in shared storage, and read back.
    """
    docs = recipe.read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = resolve_output_dir(spark, out_dir, name)
        stage_df.write.parquet(stage_dir)
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
    return docs

"""Data, model and mix configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.llm.languages import LanguageModel, fit_language_model
from sitegauge.llm.mixing import (
    AVAILABLE_TOKENS_COLUMN,
    sample_weighted_mix,
    weights_by_name,
)
from sitegauge.llm.tokens import count_tokens, tokenizer_path
from sitegauge.llm.toxicity import Lexicon, fit_lexicon
from sitegauge.sources.tables import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Hostname keywords that indicate gambling, drug, pornography, loan, piracy or advertising spam.
SPAM_HOST_WORDS = (
    """bet betting casino jackpot poker slots pharmacy pills viagra adult escort porn
    xxx loans payday keygen torrent warez ads adserver popunder linkfarm spam""".split()
)

# Sources in each domain. Unlisted sources are crawled web text.
DOMAIN_SOURCES = {
    "reference": ["src1", "src2"],
    "news": ["src3", "src4", "src5", "src6"],
    "forums": ["src7", "src8", "src9"],
}
DEFAULT_DOMAIN = "web"

DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.2, "reference": 0.2, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02

# Sources are weighted by their token count raised to this power, which upweights small sources.
SOURCE_EXPONENT = 0.5

# Token budget of the mix, as a fraction of the corpus's total tokens.
BUDGET_FRACTION = 0.8
MIX_SEED = 17


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, which is excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit the toxicity lexicon on the labelled documents in the training split."""
    train_labels_df = read(spark, data_dir, "labels").filter(~held_out())
    return fit_lexicon(read(spark, data_dir, "documents"), train_labels_df)


def fit_corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on the documents in the training split."""
    return fit_language_model(read(spark, data_dir, "documents").filter(~held_out()))


def with_domain(docs_df: DataFrame) -> DataFrame:
    """Add a `domain` column derived from each document's source."""
    domain_cases = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs_df.withColumn(
        "domain", F.coalesce(*domain_cases, F.lit(DEFAULT_DOMAIN))
    )


def get_mix_level_weights() -> dict[str, Column]:
    """Return the weight expression for each level of the mix hierarchy, from the top down."""
    return {
        "domain": weights_by_name("domain", DOMAIN_WEIGHTS),
        "lang": weights_by_name("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        "source": F.pow(AVAILABLE_TOKENS_COLUMN, SOURCE_EXPONENT),
    }


def sample_corpus_mix(docs_df: DataFrame, max_epochs: int) -> DataFrame:
    """Sample `docs_df` to match the target domain, language and source weights."""
    token_counts_df = count_tokens(with_domain(docs_df), tokenizer_path(TOKENIZER_FILE))
    return sample_weighted_mix(
        token_counts_df,
        get_mix_level_weights(),
        F.col(AVAILABLE_TOKENS_COLUMN) * BUDGET_FRACTION,
        max_epochs,
        MIX_SEED,
    )

"""Sample data and helpers for the training-data operator tests. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SENTENCE = "the river runs past the old mill and into the quiet town"
LONG_TEXT = " ".join(f"{SENTENCE} number {number}." for number in range(6000))

# Covers nulls in every column, empty and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\n", "en", None, 3),
    (4, "1234 !!", "en", "a", 7),
    (5, SENTENCE, "en", "a", len(SENTENCE)),
    (5, SENTENCE, "en", "a", len(SENTENCE)),
    (6, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (7, "one of two texts with this id", None, None, 29),
    (7, "the other text with this id 🙂", "en", "b", 29),
    (None, "a text without an id", "en", "b", 20),
]

_CONFLICTING_COLUMNS = """id score rank count row path tokens turn read length offset sequence_id fingerprint
    component_id words bigrams size license dice terms density n_tokens epoch spans block vector
    query_id place group weight budget label toxic pieces domain""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted columns with nulls."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like operator output and intermediate columns, plus a dotted name."""
    names = [
        name for name in [*_CONFLICTING_COLUMNS, "with.dot"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> dict:
    """Collect one column into a dict keyed by ID."""
    return dict(df.select(id_column, column).collect())


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

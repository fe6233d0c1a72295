"""Helpers for applying Python functions to a text column as Arrow UDFs, without a shuffle."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import sitegauge
from sitegauge.folders import is_local
from sitegauge.operators.frames import with_pinned_column
from sitegauge.session import set_defaults

# Bytes of text converted to Python objects at a time, regardless of Spark's batch size.
SLICE_BYTES = 4 << 20

# Cap the batch size because several copies of each batch are held off-heap and in Python.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}

_ASCII_SPACE = re.compile(r"[\x20\x09-\x0d]")


def with_text_columns(
    df: DataFrame,
    text_column: str,
    schema: str,
    compute: Callable[[list[str]], Iterable[tuple]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, populated by `compute`, which returns one tuple per text.

    Null texts are passed as empty strings. Existing columns with the same names are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_array(texts: list[str]) -> pa.Array:
        return pa.array(compute(texts), arrow_type)

    result_struct = compute_text_struct(
        df.sparkSession, text_column, struct_type, compute_array, slice_bytes
    )
    result_column = make_temp_column_name("outcome")
    df = with_pinned_column(df, result_column, result_struct)
    return df.withColumns(
        {name: F.col(result_column)[name] for name in struct_type.names}
    ).drop(result_column)


def compute_text_struct(
    spark: SparkSession,
    text_column: str,
    schema: StructType,
    compute: Callable[[list[str]], pa.Array],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Build a struct column of type `schema`. `compute` returns one Arrow array per slice of texts."""
    add_package_to_worker_path(spark)
    set_defaults(spark, _ARROW_BATCH_CONF)
    arrow_type = to_arrow_type(schema)

    def compute_batch(texts):
        results = [
            compute(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(compute_batch, schema)(sanitize_text(text_column))


def sanitize_text(column: str) -> Column:
    """Cast to a valid UTF-8 string, replacing null with "" and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield the texts in order, in lists of about `slice_bytes`. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    for start, count in zip(
        *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
    ):
        yield texts.slice(start, count).to_pylist()


def split_on_word_boundaries(text: str, chunk_chars: int) -> Iterator[tuple[int, str]]:
    """Yield (offset, chunk) pairs covering `text`, splitting at the first whitespace after `chunk_chars`."""
    start = 0
    while start < len(text):
        space_match = _ASCII_SPACE.search(text, start + chunk_chars)
        end = space_match.start() if space_match else len(text)
        yield start, text[start:end]
        start = end


def make_temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that does not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. Clusters use `--py-files`."""
    environment = spark.sparkContext.environment
    project_root = str(Path(sitegauge.__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and project_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, project_root])

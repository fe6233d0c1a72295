"""Split a stored table into batches of bounded size for backfills.

Each row belongs to exactly one batch, and the rows are not shuffled.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import write_out
from sitegauge.operators.frames import empty_dataframe

# An interruption loses the in-flight batch, so even a small backfill uses several batches.
MIN_BATCHES = 3

BATCH_ROWS_SETTING = "spark.sitegauge.rowsPerBatch"
DEFAULT_BATCH_ROWS = 1_000_000_000

# Maximum number of file names sampled per batch when choosing file batch boundaries.
_MAX_FILE_NAMES_PER_BATCH = 100

_BATCH_COLUMN = "batch_number"


def get_batch_count(df: DataFrame) -> int:
    """Return the number of batches in which to load `df`."""
    rows_per_batch = int(
        df.sparkSession.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS))
    )
    return max(MIN_BATCHES, math.ceil(df.count() / rows_per_batch))


def split_into_range_batches(
    df: DataFrame, order_col: str, num_batches: int | None = None
) -> list[DataFrame]:
    """Split `df` into up to `num_batches` similar-sized batches, ascending by `order_col`.

    `order_col` must not contain nulls. Equal values stay in the same batch. The files need not be
    sorted, so a batch may have to scan all of them. Beyond a few batches, it is cheaper to first
    write the rows out partitioned by batch.
    """
    num_batches = num_batches or get_batch_count(df)
    boundaries = _compute_quantiles(df, order_col, num_batches)
    if len(boundaries) < MIN_BATCHES:
        return _split_at_boundaries(df, F.col(order_col), boundaries)
    batch_number = F.array_size(
        F.filter(F.array(*boundaries), lambda boundary: boundary < F.col(order_col))
    )
    partitioned = write_out(
        df.withColumn(_BATCH_COLUMN, batch_number), partition_by=[_BATCH_COLUMN]
    )
    return [
        partitioned.filter(F.col(_BATCH_COLUMN) == i).drop(_BATCH_COLUMN)
        for i in range(len(boundaries) + 1)
    ]


def split_into_file_batches(df: DataFrame, fallback_col: str) -> list[DataFrame]:
    """Split `df` into batches of whole files, each read once, for order-independent processing.

    Falls back to range batches on `fallback_col` if the table has too few files.
    """
    num_batches = get_batch_count(df)
    names_by_hash = (
        list_input_files(df)
        .select("name")
        .distinct()
        .orderBy(F.xxhash64("name"), "name")
    )
    sampled_names = sorted(
        row["name"]
        for row in names_by_hash.take(_MAX_FILE_NAMES_PER_BATCH * num_batches)
    )
    if len(sampled_names) < num_batches:
        return split_into_range_batches(df, fallback_col, num_batches)
    boundaries = [
        F.lit(sampled_names[len(sampled_names) * i // num_batches - 1])
        for i in range(1, num_batches)
    ]
    return _split_at_boundaries(df, F.col("_metadata.file_name"), boundaries)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return (path, name) for each file containing rows of `df`; empty if it is not file-based."""
    try:
        files = df.select("_metadata.file_path", "_metadata.file_name")
    except AnalysisException:
        return empty_dataframe(df.sparkSession, "path string, name string")
    return files.toDF("path", "name").distinct()


def _compute_quantiles(df: DataFrame, order_col: str, num_batches: int) -> list[Column]:
    if num_batches < 2:
        return []
    probabilities = [i / num_batches for i in range(1, num_batches)]
    # Collect the values as strings so timestamps are not converted to Python's local time zone.
    quantiles = df.agg(
        F.percentile_approx(order_col, probabilities).cast("array<string>")
    ).first()[0]
    return [
        F.lit(quantile).cast(df.schema[order_col].dataType)
        for quantile in dict.fromkeys(quantiles or [])
    ]


def _split_at_boundaries(
    df: DataFrame, split_col: Column, boundaries: list[Column]
) -> list[DataFrame]:
    batches, remaining = [], df
    for boundary in boundaries:
        batches.append(remaining.filter(split_col <= boundary))
        remaining = df.filter(split_col > boundary)
    return [*batches, remaining]

"""Merge-on-read helpers that separate a keyed table's current rows from superseded ones.

Each stored row carries the number of the write that added it. The table's key is stored in that
column's metadata, so the data files are self-describing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitegauge.operators.joins import lookup_join

WRITE_NO, IS_REMOVAL = "write_no", "is_removal"


def add_revision_fields(
    schema: StructType, key: Sequence[str], latest_by: Sequence[str]
) -> StructType:
    """Return `schema` extended with the write number and tombstone flag columns."""
    metadata = {"key": " ".join(key), "latest_by": " ".join(latest_by)}
    return (
        StructType([*schema])
        .add(WRITE_NO, "long", metadata=metadata)
        .add(IS_REMOVAL, "boolean")
    )


def drop_superseded_rows(stored_df: DataFrame) -> DataFrame:
    """Keep the latest rows for each key, ordered by `latest_by` and then by write number.

    The latest revision is found from the key and ordering columns alone, and only for keys with
    multiple revisions. Tables without revision columns are returned unchanged.
    """
    if WRITE_NO not in stored_df.columns:
        return stored_df
    key, latest_by = (
        stored_df.schema[WRITE_NO].metadata[n].split() for n in ("key", "latest_by")
    )
    precedence = F.struct(*latest_by, WRITE_NO, (~F.col(IS_REMOVAL)).alias("is_row"))
    updated_keys = (
        stored_df.groupBy(*key)
        .agg(F.max(precedence).alias("winner"), F.min(precedence).alias("loser"))
        .filter(F.col("winner") != F.col("loser"))
        .drop("loser")
    )
    is_latest = F.col("winner").isNull() | (precedence == F.col("winner"))
    return (
        lookup_join(stored_df, updated_keys, key)
        .filter(is_latest)
        .select(*stored_df.columns)
    )


def drop_tombstones(stored_df: DataFrame) -> DataFrame:
    """Drop tombstone rows and the internal revision columns."""
    if WRITE_NO not in stored_df.columns:
        return stored_df
    return stored_df.filter(~F.col(IS_REMOVAL)).drop(WRITE_NO, IS_REMOVAL)


def get_current_rows(stored_df: DataFrame) -> DataFrame:
    """Return a table's current snapshot, given all the rows in its data files."""
    return drop_tombstones(drop_superseded_rows(stored_df))

"""Select documents by ID, so decisions use narrow rows and document text avoids shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric
from sitegauge.operators.joins import join_by_id

_HASH_RANGE = 1 << 52


def deduplicate_by_id(docs_df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null ID and keep one row per ID.

    The row to keep is chosen deterministically from its values. Only duplicate rows are aggregated.
    """
    non_null_df = docs_df.filter(F.col(id_column).isNotNull())
    id_counts_df = non_null_df.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids_df = id_counts_df.filter(F.col("count") > 1).select(
        F.col("id").alias(id_column)
    )
    duplicate_ids_df, duplicate_id_count = materialize_with_metric(
        duplicate_ids_df, F.count("*")
    )
    if not duplicate_id_count:
        return non_null_df
    row_struct = F.struct("*").alias("row")
    duplicates_df = join_by_id(
        non_null_df, duplicate_ids_df, id_column, "left_semi"
    ).select(row_struct)
    first_row = F.min_by("row", F.to_json("row")).alias("first")
    deduplicated_df = (
        duplicates_df.groupBy(F.col("row")[id_column]).agg(first_row).select("first.*")
    )
    unique_df = join_by_id(non_null_df, duplicate_ids_df, id_column, "left_anti")
    return like(docs_df, unique_df.unionByName(deduplicated_df))


def like(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Project `df` to the columns of `reference_df`, in the same order."""
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in reference_df.columns)
    )


def sample_per_class(
    df: DataFrame, label_column: str, key: Column, sample_size: int
) -> DataFrame:
    """Take a stratified sample of about `sample_size` rows per class, using the hash of `key`.

    Smaller classes are kept in full. The added `stands_for` column is the sample weight: the number
    of rows in the class that each sampled row represents.
    """
    sample_weight = F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias(
        "stands_for"
    )
    is_sampled = (
        F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)) * F.col("stands_for") < _HASH_RANGE
    )
    return join_by_id(
        df, df.groupBy(label_column).agg(sample_weight), label_column, "inner"
    ).filter(is_sampled)

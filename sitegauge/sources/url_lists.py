"""Read user-supplied URL lists from UTF-8 CSV files into the `url_list_lines` schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import exists, get_dir_size, split_filesystem_path
from sitegauge.operators.frames import empty_dataframe
from sitegauge.sources.csv_records import CHUNK_BYTES, parse_csv_records, read_chunks
from sitegauge.sources.file_tree import list_files
from sitegauge.sources.tables import SCHEMAS


def read_url_lists(
    spark: SparkSession, root: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all lists under `root`, keyed by relative path. Large files are split across tasks."""
    return _read_list_lines(list_files(spark, root), root, chunk_bytes)


def read_url_list(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a single list, keyed by `path` as given. Return no rows if the file does not exist."""
    if not exists(spark, path):
        return empty_dataframe(spark, SCHEMAS["url_list_lines"])
    folder, _, name = "".join(split_filesystem_path(spark, path)).rpartition("/")
    file_df = (
        spark.range(1)
        .select(F.lit(name), F.lit(get_dir_size(spark, path)))
        .toDF("path", "size")
    )
    return _read_list_lines(file_df, f"{folder}/", chunk_bytes).withColumn(
        "csv_input_file", F.lit(path)
    )


def _read_list_lines(files: DataFrame, root: str, chunk_bytes: int) -> DataFrame:
    """Read each list's records, adding a blank first record so that empty lists still appear."""
    records = parse_csv_records(read_chunks(files, root, chunk_bytes))
    records = records.union(files.select("path", F.lit(0), F.lit("")))
    return records.select("record_no", "file", "record").toDF(
        "line_id", "csv_input_file", "line"
    )

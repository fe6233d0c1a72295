"""Sink that writes one summary CSV file per scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.cells import to_csv_record, quote_if_needed
from sitegauge.functions.numbers import join_plain_numbers
from sitegauge.metrics import METRICS, TEXT_FIELDS
from sitegauge.operators.joins import lookup_join
from sitegauge.sinks.text_files import (
    MAX_NAME_BYTES,
    is_relative_file,
    path_room,
    write_lines,
)
from sitegauge.sources.summary_csv import get_summary_header, read_summary_cells
from sitegauge.stores.tables import StoredTable

# Placeholder for the cells of an average row that have no average.
NOT_APPLICABLE = "---"

# Redundant path segments, as in "./out" or "a//b".
_REDUNDANT_SEGMENT_PATTERN = r"(?<![^/])\.?/"

# Paths that are unsafe for file systems or Spark's readers: hidden names, path traversal, colons,
# backslashes, control characters and directories named like a summary file.
_UNSAFE_PATH_PATTERN = r"(?<![^/])[._]|[:\\\x00-\x1f]|\.(?=csv/)"

# Spark lists directories recursively and overflows the stack at a few hundred levels.
_MAX_FOLDER_DEPTH = 100


def format_summary_record() -> Column:
    """Format a `build_summary_table` row as a CSV record. Nulls become empty cells."""

    def format_non_metric(col_name: str) -> Column:
        text = quote_if_needed(F.col(col_name).cast("string"))
        return F.when(F.col("averaged").isNotNull(), NOT_APPLICABLE).otherwise(text)

    metric_placeholders = ",".join([NOT_APPLICABLE] * len(METRICS))
    return to_csv_record(
        [
            quote_if_needed(F.col("mode")),
            *map(format_non_metric, TEXT_FIELDS),
            F.when(F.col("averaged") == 0, metric_placeholders).otherwise(
                join_plain_numbers(METRICS)
            ),
            format_non_metric("run_iteration"),
        ]
    )


def get_summary_index(spark: SparkSession, root: str) -> StoredTable:
    """Return the index table that maps each scan to its summary `file` under `root`."""
    return StoredTable(
        spark,
        f"{root}/summary_files",
        "scan_id bigint, summary_path string, file string",
    )


def write_summary_csv(summary: DataFrame, labels: DataFrame, root: str) -> None:
    """Write each labelled scan's summary to its `summary_path` under `root`, with a header.

    If that path collides with another, is unsafe or is too long for the file system, the scan id is
    appended to the name and only the invalid part is changed. Paths are recorded in the summary
    index before any file is written, so a scan's path never changes. A file whose content has
    changed is overwritten in full.
    """
    spark = summary.sparkSession
    index = get_summary_index(spark, root)
    scans_with_results = summary.filter("averaged IS NOT NULL AND row_no = 1").select(
        "scan_id"
    )
    requested_paths = (
        labels.select("scan_id", "summary_path")
        .dropna()
        .join(scans_with_results, "scan_id")
    )
    index.append(
        _assign_file_paths(requested_paths, index.read(), path_room(spark, root))
    )

    header = F.when(F.col("row_no") == 1, ",".join(get_summary_header(spark)))
    line = F.concat_ws("\n", header, format_summary_record())
    lines = summary.select(
        "scan_id", F.col("row_no").alias("line_no"), line.alias("line")
    )
    write_lines(lines.join(index.read(), "scan_id"), root)


def read_written_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Read the cells written by `write_summary_csv`, with each file's scan id and path."""
    index = get_summary_index(spark, root).read()
    folders = index.select(
        F.regexp_extract("file", r"(?s)\A(.*)/", 1).alias("folder")
    ).distinct()
    return read_summary_cells(spark, root, folders).join(index, "file")


def _assign_file_paths(
    requested_paths: DataFrame, assigned_paths: DataFrame, max_path_bytes: int
) -> DataFrame:
    path = F.col("file")
    new_paths = requested_paths.join(assigned_paths, "scan_id", "left_anti").withColumn(
        "file", F.regexp_replace("summary_path", _REDUNDANT_SEGMENT_PATTERN, "")
    )
    path_counts = (
        new_paths.select(path).union(assigned_paths.select(path)).groupBy(path).count()
    )
    depth = F.regexp_count(path, F.lit("/"))
    is_safe = (
        ~path.rlike(_UNSAFE_PATH_PATTERN)
        & is_relative_file("file", max_path_bytes)
        & (depth <= _MAX_FOLDER_DEPTH)
    )

    suffix = F.format_string(".scan%s.csv", "scan_id")
    segments = F.split(
        F.regexp_replace(
            F.regexp_replace(path, r"\.csv\z", ""), _UNSAFE_PATH_PATTERN, "-"
        ),
        "/",
    )
    file_name = F.concat(
        _truncate_to_bytes(
            F.element_at(segments, -1), MAX_NAME_BYTES - F.length(suffix)
        ),
        suffix,
    )
    dir_segments = F.slice(segments, 1, F.least(depth, F.lit(_MAX_FOLDER_DEPTH)))
    dir_segments = F.transform(
        dir_segments, lambda segment: _truncate_to_bytes(segment, F.lit(MAX_NAME_BYTES))
    )
    dir_path = _truncate_to_bytes(
        F.array_join(dir_segments, "/"), max_path_bytes - F.octet_length(file_name) - 1
    )
    fallback_path = F.regexp_replace(
        F.concat(dir_path, F.lit("/"), file_name), _REDUNDANT_SEGMENT_PATTERN, ""
    )
    resolved_path = F.when(is_safe & (F.col("count") == 1), path).otherwise(
        fallback_path
    )
    return lookup_join(new_paths, path_counts, ["file"]).withColumn(
        "file", resolved_path
    )


def _truncate_to_bytes(text: Column, max_bytes: Column) -> Column:
    """Return the longest prefix of `text` that fits in `max_bytes` bytes."""
    prefix = F.substr(text.cast("binary"), F.lit(1), max_bytes).cast("string")
    return F.when(F.is_valid_utf8(prefix), prefix).otherwise(
        F.left(text, F.length(prefix) - 1)
    )

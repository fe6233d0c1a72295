"""Read summary CSV files as raw string cells or typed results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.numbers import decimal_number, display_number
from sitegauge.metrics import AVERAGE_SUFFIX, DISPLAY_METRICS, METRICS, RESULT_COLUMNS
from sitegauge.operators.reports import version_key
from sitegauge.sources.csv_records import parse_csv_records, read_chunks
from sitegauge.sources.file_tree import list_files, list_folders
from sitegauge.sources.files import CSV_DIALECT


def get_summary_header(spark: SparkSession) -> list[str]:
    """Return the summary header. The version column is named after its key in the reports."""
    version_column = re.sub("(?<=.)(?=[A-Z])", "_", version_key(spark)).lower()
    return [
        version_column if name == "auditor_version" else name for name in RESULT_COLUMNS
    ]


def read_summary_cells(
    spark: SparkSession, root: str, folders: DataFrame | None = None
) -> DataFrame:
    """Read all CSV files under `root` as string columns, with each row's `file` and `row_no`.

    Hidden files are skipped. Passing the `folders` that contain the files avoids a recursive
    listing. A header that does not match the summary header (ignoring case) fails the job rather
    than producing misaligned columns.
    """
    entries = (
        list_files(spark, root) if folders is None else list_folders(folders, root)
    )
    is_hidden = F.col("path").rlike(r"(?:\A|/)[_.]")
    files = entries.filter(
        F.col("name").endswith(".csv") & ~F.col("is_dir") & ~is_hidden
    )
    expected_header = ",".join(get_summary_header(spark))
    is_valid_header = F.lower(F.translate("record", '"', "")) == expected_header
    header_error = F.raise_error(
        F.concat(F.lit("Not the header of a summary in "), "file")
    )
    is_data_row = (
        F.when(F.col("record_no") > 1, True)
        .when(is_valid_header, False)
        .otherwise(header_error)
    )
    string_schema = ", ".join(f"{name} string" for name in RESULT_COLUMNS)
    cells = F.from_csv("record", string_schema, CSV_DIALECT)
    return (
        parse_csv_records(read_chunks(files, root))
        .filter(is_data_row)
        .select(
            "file", (F.col("record_no") - 1).alias("row_no"), F.inline(F.array(cells))
        )
        .fillna("")
    )


def parse_summary_results(cells: DataFrame) -> DataFrame:
    """Parse summary rows into typed results, skipping average rows.

    Supports both the current format with plain numbers and the legacy format, in which display
    metrics are strings such as "1,230 ms".
    """
    parsed_metrics = {
        name: (display_number if name in DISPLAY_METRICS else decimal_number)(
            F.col(name)
        )
        for name in METRICS
    }
    results = cells.filter(~F.col("mode").endswith(AVERAGE_SUFFIX))
    return results.withColumns(
        {**parsed_metrics, "run_iteration": F.col("run_iteration").try_cast("int")}
    )

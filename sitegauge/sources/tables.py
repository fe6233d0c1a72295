"""Schemas and readers for the input tables. All timestamps are UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per launch of a scan, with its options.
    "scans": """
        scan_id bigint, base_url string, url_target string, csv_input_file string,
        output_dir string, max_urls int, runs_per_url int, disable_mobile boolean,
        started_at timestamp_ntz""",
    # One row per HTTP fetch of a robots file, sitemap or home page.
    "responses": """
        response_id bigint, url string, fetched_at timestamp_ntz, status int,
        content_type string, body string""",
    # One row per unparsed record of a user's CSV list.
    "url_list_lines": "line_id bigint, csv_input_file string, line string",
    # One row per entry seen in an output folder.
    "run_folders": "output_dir string, run_name string, is_dir boolean, created_at timestamp_ntz",
    # One row per delivery of a report file. Rows with the same id are duplicates.
    "reports": """
        report_id bigint, scan_id bigint, report_path string, run_iteration int, mode string,
        arrived_at timestamp_ntz, report_json string""",
    # One row per logged audit that wrote no report. Rows with the same id are duplicates.
    "audit_failures": """
        failure_id bigint, scan_id bigint, url string, run_iteration int, mode string,
        failed_at timestamp_ntz, exit_code int, stderr string""",
    # One row per fetch of a robots file at the scheme and host that serve a site's pages.
    "robots_fetches": """
        fetch_id bigint, url string, fetched_at timestamp_ntz, status int, body string""",
}

# The column that defines arrival order for each incrementally loaded table.
ARRIVAL_ORDER_COLUMNS = {
    "responses": "response_id",
    "reports": "arrived_at",
    "audit_failures": "failure_id",
}

# By default Spark ignores files more than a week older than the newest one. Moved files keep their
# modification times, so they could otherwise be skipped.
_UNLIMITED_FILE_AGE = "10000000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they are added to a table's folder, reading each once, oldest first."""
    return stream_folder(
        spark, get_table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder of Parquet files, picking up new files regardless of their age."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit_options)
        .parquet(path)
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"

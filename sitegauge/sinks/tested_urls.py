"""CSV export of the URLs that were actually tested.

Each export goes to a new numbered directory in `urls_tested`. Readers use the latest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegauge.folders import list_dir, exists
from sitegauge.sources.files import CSV_DIALECT, escape_glob_path

FOLDER_NAME = "urls_tested"
_SCHEMA = "scan_id bigint, url string, done_tasks bigint"
_CSV_OPTIONS = {**CSV_DIALECT, "header": "true", "lineSep": "\n"}
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_tested_urls(tested_urls: DataFrame, root: str) -> None:
    """Write (scan_id, url, done_tasks) under `<root>/urls_tested`, with headers."""
    export_number = (
        max(_list_export_numbers(tested_urls.sparkSession, root), default=0) + 1
    )
    writer = tested_urls.select("scan_id", "url", "done_tasks").write.option(
        _SUCCESS_MARKER_SETTING, "true"
    )
    writer.options(**_CSV_OPTIONS).csv(_folder(root, export_number))


def read_tested_urls(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest complete export written by `write_tested_urls` under `root`."""
    for export_number in sorted(_list_export_numbers(spark, root), reverse=True):
        if exists(spark, f"{_folder(root, export_number)}/_SUCCESS"):
            reader = spark.read.schema(_SCHEMA).options(**_CSV_OPTIONS)
            return reader.csv(escape_glob_path(_folder(root, export_number))).fillna("")
    raise FileNotFoundError(f"No list of tested URLs has been written below {root}.")


def _folder(root: str, export_number: int) -> str:
    return f"{root}/{FOLDER_NAME}/{export_number:06d}"


def _list_export_numbers(spark: SparkSession, root: str) -> list[int]:
    return [
        int(name)
        for name in list_dir(spark, f"{root}/{FOLDER_NAME}")
        if name.isdecimal()
    ]

"""Export of URL lists for future scans, one CSV file per scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.folders import list_dir, exists, ensure_dir
from sitegauge.functions.cells import quote_if_needed
from sitegauge.sinks.text_files import write_lines

_COMPLETION_MARKER = "_complete"


def write_url_lists(entries: DataFrame, root: str) -> str:
    """Write (scan_id, pos, url) rows to headerless `<scan_id>.csv` files and return the directory.

    Each export goes to a new numbered directory in `root`, so lists are never overwritten and a
    scan with no remaining entries does not keep a stale list.
    """
    spark = entries.sparkSession
    export_dir = (
        f"{root}/{max(map(int, _list_exports(spark, root)), default=0) + 1:06d}"
    )
    file_name = F.format_string("%d.csv", "scan_id")
    line = quote_if_needed(F.col("url"))
    write_lines(
        entries.select(file_name, "pos", line).toDF("file", "line_no", "line"),
        export_dir,
    )
    ensure_dir(spark, f"{export_dir}/{_COMPLETION_MARKER}")
    return export_dir


def get_latest_url_lists_dir(spark: SparkSession, root: str) -> str:
    """Return the latest complete export directory, for `read_url_lists` or `--url-lists`."""
    for name in sorted(_list_exports(spark, root), key=int, reverse=True):
        if exists(spark, f"{root}/{name}/{_COMPLETION_MARKER}"):
            return f"{root}/{name}"
    raise FileNotFoundError(f"No URL lists have been written to {root}.")


def _list_exports(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_dir(spark, root) if name.isdecimal()]

"""Parse user-supplied CSV lists of URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.cells import first_cell
from sitegauge.functions.text import strip
from sitegauge.operators.ordering import OrderedGroups


def listed_urls(list_lines: DataFrame) -> DataFrame:
    """Return (csv_input_file, line_id, url), where `url` is each record's trimmed first cell.

    Records with a blank first cell are dropped. Headers, duplicates and asset URLs are kept.
    """
    url = strip(first_cell(F.col("line"))).alias("url")
    return list_lines.select("csv_input_file", "line_id", url).filter(
        F.col("url") != ""
    )


def number_listed_urls(urls: DataFrame) -> DataFrame:
    """Return (csv_input_file, pos, url), numbering each file's URLs from 1 in record order."""
    numbered = OrderedGroups(urls, ["csv_input_file"], ["line_id"]).with_numbers("pos")
    return numbered.rows.select("csv_input_file", "pos", "url")

"""Expressions for parsing and formatting CSV text.

A quote is special only at the start of a field. An unclosed quote extends to the end of the input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_UNQUOTED_PATTERN = r"(?>[^,\r\n]*)"
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+{_UNQUOTED_PATTERN}'
_CLOSED_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'

# Group 1 captures the quoted content, and group 2 any trailing text up to the next comma.
_QUOTED_CELL_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"?([^,]*)'


def split_records(text: Column | str) -> Column:
    """Split CSV `text` into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"), 0
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether CSV `text` ends inside an unclosed quoted field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_CLOSED_CELL_PATTERN}[,\r\n])*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def first_cell(record: Column) -> Column:
    """Extract the first field of a CSV record."""
    unescaped = F.replace(
        F.regexp_extract(record, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        record.startswith('"'),
        F.concat(unescaped, F.regexp_extract(record, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(F.substring_index(record, ",", 1))


def to_csv_record(fields: Iterable[Column]) -> Column:
    """Join `fields` into a CSV record without a line terminator. Nulls become empty fields."""
    return F.concat_ws(",", *(F.coalesce(field, F.lit("")) for field in fields))


def quote_if_needed(text: Column) -> Column:
    """Format `text` as a CSV field, quoting it if it contains a comma, quote or line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

"""Text helpers that handle all Unicode whitespace, whereas Spark's built-ins handle only spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from `text`."""
    return F.regexp_extract(
        text, rf"(?s)\A[{WHITESPACE_CHARS}]*+(.*[^{WHITESPACE_CHARS}])", 1
    )


def is_non_empty(text: Column | str) -> Column:
    """Check whether `text` is neither null nor empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def lines(text: Column | str) -> Column:
    """Split `text` into lines on any kind of line break."""
    return F.split(text, r"\R|[\x1c-\x1e]")


def default_if_empty(text: Column, default: str) -> Column:
    """Return `text`, or `default` if it is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def concat_ordered(text: str, *order_by: str) -> Column:
    """Aggregate the `text` column by concatenating its values, sorted by the `order_by` columns."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text)))[text], ""
    )

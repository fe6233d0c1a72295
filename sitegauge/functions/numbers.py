"""Expressions for parsing, formatting and comparing numeric report values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_NUMERIC_CHAR_PATTERN = r"[^0-9.eE+\s-]"


def decimal_number(text: Column) -> Column:
    """Parse `text` as a decimal number, returning null if it is invalid.

    A plain cast would also accept "NaN", "Infinity" and "1d".
    """
    return F.when(~text.rlike(_NON_NUMERIC_CHAR_PATTERN), text.try_cast("double"))


def display_number(text: Column) -> Column:
    """Extract the number from a display value, e.g. 1230 from "1,230 ms". Null if there is none.

    Everything except digits and dots is stripped, so units, signs and commas are not interpreted.
    """
    return F.regexp_replace(text, "[^0-9.]+", "").try_cast("double")


def plain_text(number: Column) -> Column:
    """Format a double without scientific notation, so `display_number` parses it back exactly."""
    text = number.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    integer_digit_count = F.substring_index(text, "E", -1).try_cast("int") + 1
    small_text = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -integer_digit_count), digits
    )
    large_text = F.concat(
        F.rpad(digits, integer_digit_count, "0"),
        F.lit("."),
        F.substr(digits, integer_digit_count + 1),
        F.lit("0"),
    )
    sign = F.when(number < 0, "-").otherwise("")
    plain_notation = F.concat(
        sign, F.when(integer_digit_count > 0, large_text).otherwise(small_text)
    )
    return F.when(text.contains("E"), plain_notation).otherwise(text)


def join_plain_numbers(columns: Sequence[str]) -> Column:
    """Join the doubles in `columns` with commas, formatted as `plain_text`. Nulls become empty."""
    numbers = F.array(*columns)
    default_notation = F.array_join(numbers.cast("array<string>"), ",", "")
    plain_notation = F.array_join(F.transform(numbers, plain_text), ",", "")
    return F.when(default_notation.contains("E"), plain_notation).otherwise(
        default_notation
    )


def round_for_comparison(number: Column) -> Column:
    """Round `number` to nine decimal places so that summation order cannot affect comparisons."""
    return F.round(number, 9)

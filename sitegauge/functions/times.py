"""Timestamp helpers. All values are `timestamp_ntz` in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_OFFSET_PATTERN = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]+)?(?:{_UTC_OFFSET_PATTERN})?\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert `timestamp` to microseconds since the Unix epoch."""
    # Avoid `timestamp_diff`, which converts through the session time zone and its DST gaps.
    return F.call_function(
        "div", F.try_subtract(timestamp, _epoch()), F.lit(timedelta(microseconds=1))
    )


def time_bucket_index(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the bucket of `bucket_micros` microseconds that contains `timestamp`."""
    epoch_micros = to_epoch_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(bucket_micros)),
        F.lit(bucket_micros),
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def iso_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp to UTC, or null if invalid. A missing offset means UTC."""
    with_offset = F.regexp_replace(
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0), r"T[0-9:.]+\z", "$0Z"
    )
    return to_utc_ntz(with_offset.try_cast("timestamp"))


def leading_date(text: Column | str) -> Column:
    """Parse the yyyy-MM-dd date at the start of `text`, or return null if missing or invalid."""
    return F.regexp_extract(text, rf"\A{_DATE_PATTERN}", 0).try_cast("date")


def format_year_month(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)

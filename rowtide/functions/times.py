"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the
session time zone, which shifts them around daylight saving transitions. These helpers avoid that.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# Timestamp formats: 2026-01-02T03:04:05Z in change messages, and
# 2026-01-02 03:04:05 with optional milliseconds in listings.
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
ISO_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}Z"
SQL_TIMESTAMP_PATTERN = rf"{DATE_PATTERN} {TIME_PATTERN}(\.\d{{1,3}})?"


def timestamp_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal with the wall-clock time of ``value``."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_microseconds(duration)} microseconds"


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the epoch, interpreting ``time`` as UTC."""
    return ((time - _epoch()).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def epoch_millis(time: Column) -> Column:
    """Return milliseconds since the epoch, rounded down."""
    return floor((time - _epoch()).cast("decimal(19,6)") * 1000).cast("bigint")


def to_instant(time: Column, offset: timedelta = timedelta()) -> Column:
    """Convert a naive UTC ``time`` plus ``offset`` to an instant, as watermarks require."""
    return timestamp_micros(epoch_micros(time) + to_microseconds(offset))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a naive UTC timestamp."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval`` since the epoch."""
    return timestamp_add(
        "MICROSECOND", -pmod(epoch_micros(time), lit(to_microseconds(interval))), time
    )


def parse_time(text: Column, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse a timestamp, or return null if it is invalid or doesn't fully match the regex."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast("timestamp_ntz"))


def clock_text(time: Column) -> Column:
    """A time cut to the second and written like ``2026-01-02 03:04:05``."""
    return substring_index(time.cast("string"), ".", 1)


def iso_text(time: Column) -> Column:
    """A time cut to the second and written like ``2026-01-02T03:04:05Z``."""
    return concat(replace(clock_text(time), lit(" "), lit("T")), lit("Z"))

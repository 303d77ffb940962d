"""Timestamp helpers. All use ``timestamp_ntz``, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, lit, when

# Matches a date with an optional time. Spark's cast is more lenient, so strings are validated against this first.
_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)? *\z"


def parse_time(column: Column | str) -> Column:
    """Parse an ISO-like timestamp string, returning null if invalid. Parsed timestamps pass through unchanged."""
    column = (col(column) if isinstance(column, str) else column).cast("string")
    return when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp_ntz"))


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if value.tzinfo is not None:
        raise ValueError(
            f"Check-in times have no time zone, so they cannot be compared with {value}"
        )
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def whole_days_since(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down (six hours earlier gives -1)."""
    is_earlier_in_day = _time_of_day(end) < _time_of_day(start)
    return datediff(end.cast("date"), start.cast("date")) - is_earlier_in_day.cast(
        "int"
    )


def time_slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return floor(
        (timestamp - timestamp_literal(datetime.min)).cast("long")
        / width.total_seconds()
    )


def _time_of_day(timestamp: Column) -> Column:
    return timestamp - timestamp.cast("date").cast("timestamp_ntz")

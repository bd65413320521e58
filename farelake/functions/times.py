"""Arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone,
which shifts timestamps that fall in a daylight saving gap. The expressions here avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
CALENDAR_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Epoch milliseconds for the start of year 1 and the end of year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def _ticks_sql(time: str, tick_seconds: str) -> str:
    """Build SQL counting whole ticks since ``CALENDAR_START``. The interval is non-negative, so ``div`` floors."""
    return f"(({time} - {CALENDAR_START}) div INTERVAL '{tick_seconds}' SECOND)"


def epoch_millis(time: str) -> Column:
    """Convert a timestamp column, interpreted as UTC, to epoch milliseconds, rounding down."""
    return F.expr(f"{_ticks_sql(time, '0.001')} + {MIN_EPOCH_MILLIS}")


def calendar_micros(time: str) -> Column:
    """Return the microseconds since the start of year 1."""
    return F.expr(_ticks_sql(time, "0.000001"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    timestamp = F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH))
    return F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), timestamp)


def window_start(millis: Column, minutes: int) -> Column:
    """Return the UTC start of the tumbling window containing the given epoch milliseconds."""
    start_millis = millis - F.pmod(millis, F.lit(minutes * 60_000))
    return F.when(millis >= MIN_EPOCH_MILLIS, from_epoch_millis(start_millis))


def format_hour_partition(millis: Column) -> Column:
    """Format epoch milliseconds as an hourly UTC partition value, such as ``2021-01-31T12``."""
    return F.translate(
        F.substring(from_epoch_millis(millis).cast("string"), 1, 13), " ", "T"
    )


def minute_diff_sql(start: str, end: str) -> str:
    """Build SQL counting the minute boundaries crossed, for use in views. 00:00:59 to 00:01:00 counts as 1."""
    return f"({_ticks_sql(end, '60')} - {_ticks_sql(start, '60')})"


def _whole_units_between(start: str, end: str, unit_micros: int) -> Column:
    micros_sql = f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"
    return F.expr(
        f"({micros_sql} - pmod({micros_sql}, {unit_micros})) div {unit_micros}"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return _whole_units_between(start, end, 1_000_000)


def millis_between(start: str, end: str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return _whole_units_between(start, end, 1_000)


def month_start(time: str) -> Column:
    """Truncate a timestamp column to the first day of its month, as a date."""
    return F.trunc(F.col(time).cast("date"), "month")


def file_month() -> Column:
    """Return the first day of the month of a raw row's source file."""
    return F.make_date("source_year", "source_month", F.lit(1))


def time_text(time: str, separator: str = " ") -> Column:
    """Format a timestamp column as ``yyyy-MM-dd HH:mm:ss``. Use the separator ``T`` for ISO 8601."""
    formatted = F.substring_index(F.col(time).cast("string"), ".", 1)
    return (
        formatted
        if separator == " "
        else F.replace(formatted, F.lit(" "), F.lit(separator))
    )

"""Timestamp arithmetic that is independent of the session time zone.

`date_trunc`, `unix_micros` and similar functions convert through the session time zone, which shifts values
near a daylight-saving transition. These helpers work in microseconds directly on `timestamp_ntz` values.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    date_sub,
    expr,
    format_string,
    lit,
    nullif,
    pmod,
    regexp_extract,
    weekday,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = datetime(1970, 1, 1)

# A stored ride duration: optional whole days, then H:MM:SS.
DURATION_PATTERN = (
    r"\A(?:([0-9]{1,9}) days?, )?([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
)


def timestamp_lit(dt: datetime) -> Column:
    """Convert a naive `datetime` to a `timestamp_ntz` literal."""
    return lit(dt.isoformat(" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * SECOND).cast("bigint")


def to_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_lit(EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    return timestamp_lit(EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def floor_time(timestamp: Column, interval_micros: int) -> Column:
    """Truncate `timestamp` to the start of its bucket of `interval_micros` microseconds."""
    return from_micros(
        floor_div(to_micros(timestamp), interval_micros) * interval_micros
    )


def round_to_second(timestamp: Column) -> Column:
    """Round `timestamp` to the nearest second, using half-even rounding."""
    return from_micros(bround(to_micros(timestamp), -6))


def to_date(timestamp: Column) -> Column:
    return timestamp.cast("date")


def start_of_week(timestamp: Column) -> Column:
    return date_sub(to_date(timestamp), weekday(to_date(timestamp)))


def format_duration(seconds: Column) -> Column:
    """Format seconds as `H:MM:SS`, prefixed with `1 day, ` or `N days, ` for 24 hours or more."""
    days = floor_div(seconds, 86_400)
    prefix = (
        when(days == 0, "")
        .when(days == 1, "1 day, ")
        .when(days > 1, format_string("%d days, ", days))
    )
    parts = floor_div(seconds, 3_600) % 24, floor_div(seconds, 60) % 60, seconds % 60
    return concat(prefix, format_string("%d:%02d:%02d", *parts))


def parse_duration(text: Column) -> Column:
    """Parse the output of `format_duration` into seconds. Returns null for any other text."""
    days, hours, minutes, seconds = (
        nullif(regexp_extract(text, DURATION_PATTERN, group), lit("")).cast("bigint")
        for group in (1, 2, 3, 4)
    )
    return coalesce(days, lit(0)) * 86_400 + hours * 3_600 + minutes * 60 + seconds

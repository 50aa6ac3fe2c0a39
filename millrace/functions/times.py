"""UTC dates, periods and durations. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    dayofweek,
    expr,
    lit,
    pmod,
    replace,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from millrace.functions.columns import as_column

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_ISO_MINUTE_PREFIX = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"


def floor_to(micros: Column, step_us: int) -> Column:
    """Floor ``micros`` to a multiple of ``step_us``, including for times before 1970."""
    return micros - pmod(micros, lit(step_us))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_us = floor_to(unix_micros(as_column(instant)), DAY_US)
    return date_from_unix_date((midnight_us / DAY_US).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_micros(unix_date(as_column(day)) * lit(DAY_US))


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    day = as_column(day)
    return date_sub(day, dayofweek(day) - 1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(as_column(end)) - unix_micros(as_column(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return micros_between(start, end) / SECOND_US


def _ntz_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _one_microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def clock_micros(clock_time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    return call_function(
        "div", as_column(clock_time) - _ntz_epoch(), _one_microsecond()
    )


def clock_time(micros: Column | str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return _ntz_epoch() + _one_microsecond() * as_column(micros)


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm[:ss]`` as a ``timestamp_ntz``, returning null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_ISO_MINUTE_PREFIX + r"(?::\d\d)?\z"), text.try_cast("timestamp_ntz")
    )


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` as a timestamp, returning null if invalid."""
    text = as_column(text)
    with_seconds = when(
        text.rlike(_ISO_MINUTE_PREFIX + r":\d\d(?:\.\d+)?Z\z"), text
    ).when(
        text.rlike(_ISO_MINUTE_PREFIX + r"Z\z"), replace(text, lit("Z"), lit(":00Z"))
    )
    return with_seconds.try_cast("timestamp")

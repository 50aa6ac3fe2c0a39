"""Assign rows to daily or weekly UTC periods and select the periods due for processing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from millrace.functions.columns import as_column
from millrace.functions.times import utc_date, utc_midnight, week_start

PERIOD_DAYS = {"day": 1, "week": 7}


def _kind(frequency: Column | str) -> Column:
    if isinstance(frequency, str) and frequency not in PERIOD_DAYS:
        raise ValueError(f"a period is one of {sorted(PERIOD_DAYS)}, not {frequency!r}")
    return lit(frequency)


def period_days(frequency: Column | str) -> Column:
    """Return the period length in days. ``frequency`` is ``day``, ``week`` or a column of these."""
    kind = _kind(frequency)
    return coalesce(*[when(kind == name, days) for name, days in PERIOD_DAYS.items()])


def period_start(day: Column | str, frequency: Column | str) -> Column:
    """Return the first date of the period containing ``day``. Weeks start on Sunday."""
    kind = _kind(frequency)
    return when(kind == "day", as_column(day)).when(kind == "week", week_start(day))


def assign_period(rows: DataFrame, time: str, frequency: str) -> DataFrame:
    """Add ``<frequency>_start`` and the exclusive ``<frequency>_end`` for each row's ``time``."""
    start = period_start(utc_date(time), frequency)
    return rows.withColumns(
        {
            f"{frequency}_start": start,
            f"{frequency}_end": date_add(start, PERIOD_DAYS[frequency]),
        }
    )


def select_due(
    rows: DataFrame,
    time: str,
    frequency: Column | str,
    as_of: dt.date,
    start: Column | dt.date | None = None,
    catchup: Column | bool = False,
) -> DataFrame:
    """Filter to rows in the period containing ``as_of`` and add their ``period_start``.

    With ``catchup``, also include earlier periods back to the one containing ``start``. Nothing is
    due if ``as_of`` is before ``start``. Schedule settings may be columns, to vary by row.
    """
    start = lit(start).cast("date")
    row_period = col("period_start")
    current = period_start(lit(as_of), frequency)
    since_start = start.isNull() | (row_period >= period_start(start, frequency))
    is_due = (row_period == current) | (
        lit(catchup) & (row_period < current) & since_start
    )
    # No due period ends after this bound. It is a constant, so it is pushed down to the scan.
    upper_bound = utc_midnight(lit(as_of + dt.timedelta(max(PERIOD_DAYS.values()))))
    return (
        rows.filter(as_column(time) < upper_bound)
        .withColumn("period_start", period_start(utc_date(time), frequency))
        .filter(is_due & (start.isNull() | (start <= lit(as_of))))
    )

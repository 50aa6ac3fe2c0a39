"""Operators on time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from millrace.functions.times import HOUR_US, SECOND_US, floor_to


def _hourly_deltas(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Compute the net ``change`` in active intervals per timestamp ``at``, resetting every hour.

    An interval adds one at its start and again at the start of each later hour it overlaps.
    Intervals that span the same hours are aggregated before those hours are exploded.
    """
    start_us = unix_micros(start)
    end_us = unix_micros(end)
    first_hour = floor_to(start_us, HOUR_US)
    last_hour = floor_to(end_us - 1, HOUR_US)

    def make_event(
        at: Column, from_hour: Column, to_hour: Column, change: int
    ) -> Column:
        fields = {
            "at": at,
            "from_hour": from_hour,
            "to_hour": to_hour,
            "change": lit(change),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    events = array(
        make_event(start_us, first_hour, first_hour, 1),
        make_event(first_hour + HOUR_US, first_hour + HOUR_US, last_hour, 1),
        make_event(end_us, last_hour, last_hour, -1),
    )
    return (
        intervals.filter(end_us > start_us)
        .select(inline(events))
        .filter(col("from_hour") <= col("to_hour"))
        .groupBy("at", "from_hour", "to_hour")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("intervals"),
        )
        .withColumn("hour", explode(sequence("from_hour", "to_hour", lit(HOUR_US))))
        .withColumn("at", greatest("at", "hour"))
    )


def hourly_concurrency(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Compute the count of overlapping ``intervals``, ``peak_active`` and ``busy_s`` per UTC hour.

    Intervals are half-open, ``[start, end)``. The running count is rolled up from timestamps to
    seconds to hours, so window size is bounded by time resolution rather than interval count.
    """
    remaining_us = col("hour") + HOUR_US - col("at")
    deltas = _hourly_deltas(intervals, start, end).withColumns(
        {
            "second": floor_to(col("at"), SECOND_US),
            "busy": col("change").cast("decimal(19,0)") * remaining_us,
        }
    )
    totals = [F.sum(name).alias(name) for name in ("change", "intervals", "busy")]
    running_delta = F.sum("change").over(
        Window.partitionBy("hour", "second").orderBy("at")
    )
    per_second = (
        deltas.withColumn("rise", running_delta)
        .groupBy("hour", "second")
        .agg(*totals, F.max("rise").alias("rise"))
    )
    active_after = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    return (
        per_second.withColumn("peak", active_after - col("change") + col("rise"))
        .groupBy("hour")
        .agg(
            timestamp_micros("hour").alias("hour_start"),
            F.sum("intervals").alias("intervals"),
            F.max("peak").alias("peak_active"),
            (F.sum("busy").cast("double") / SECOND_US).alias("busy_s"),
        )
        .drop("hour")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_us: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are within ``gap_us``, summing ``sum_cols``.

    Intervals that start in the same ``gap_us``-wide time bucket always merge, so they are
    pre-aggregated. The window then sorts one row per key and bucket, regardless of interval count.
    """
    aggregations = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end = F.max(unix_micros(end)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor_to(unix_micros(start), gap_us).alias("_slot"))
        .agg(*aggregations)
        .withColumn("_apart", unix_micros(start) - prev_max_end > gap_us)
        .withColumn("_group", count_if("_apart").over(window))
        .groupBy(*keys, "_group")
        .agg(*aggregations)
        .drop("_group")
    )

"""Operators for time series with one row per key and ``timestamp_ntz`` timestamp.

Each series is partitioned into time blocks that are processed independently, so a long series is
distributed across many tasks. Only data at block boundaries is processed again.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.columns import as_column, quote_identifiers
from millrace.functions.times import clock_micros, clock_time, floor_to

BLOCK = dt.timedelta(days=7)

# Lookback windows sort a task's rows in several orders, and each sort buffers its own copy.
_ROWS_PER_TASK = 250_000


def _to_micros(duration: dt.timedelta) -> int:
    return duration // dt.timedelta(microseconds=1)


def _assign_time_blocks(rows: DataFrame, time: str, block: dt.timedelta) -> DataFrame:
    ts = clock_micros(time)
    return rows.withColumns({"_at": ts, "_block": floor_to(ts, _to_micros(block))})


def _window_until(keys: Sequence[str], offset: dt.timedelta) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("_at")
    return window.rangeBetween(Window.unboundedPreceding, -_to_micros(offset))


class TrailingMean(NamedTuple):
    """Rolling mean of ``column`` over a window of length ``span`` ending ``lag`` before each row.

    The window excludes its start and includes its end. Nulls are ignored, and the result is null
    if the window has fewer than ``min_values`` values.
    """

    column: str
    span: dt.timedelta
    min_values: int = 1
    lag: dt.timedelta = dt.timedelta(0)

    @property
    def reach(self) -> dt.timedelta:
        return self.lag + self.span

    def over(self, keys: Sequence[str]) -> Column:
        """Build the rolling mean expression, partitioned by ``keys``.

        Time is split into buckets of length ``span``, so every window is a suffix of one bucket
        plus a prefix of the next. Prefix and suffix sums take linear time. Unlike a difference of
        cumulative sums, they cannot lose precision to large values outside the window.
        """
        values = as_column(self.column)
        ts = col("_at")
        span_us = _to_micros(self.span)
        bucket = floor_to(ts, span_us)
        end_bucket = floor_to(ts - _to_micros(self.lag), span_us)

        def partial_sum(order: Column, frame_end: int, target_bucket: Column) -> Column:
            running_sum = F.sum(values).over(
                Window.partitionBy(*keys, bucket).orderBy(order)
            )
            frame = Window.partitionBy(*keys).orderBy(order)
            frame = frame.rangeBetween(Window.unboundedPreceding, frame_end)
            in_bucket = F.last(bucket).over(frame) == target_bucket
            return zeroifnull(when(in_bucket, F.last(running_sum).over(frame)))

        total = partial_sum(ts.asc(), -_to_micros(self.lag), end_bucket)
        total += partial_sum(
            ts.desc(), _to_micros(self.reach) - 1, end_bucket - span_us
        )
        end_count, start_count = (
            F.count(values).over(_window_until(keys, offset))
            for offset in (self.lag, self.reach)
        )
        count = end_count - start_count
        return when(count >= max(self.min_values, 1), total / count)


class LaggedValue(NamedTuple):
    """Value of ``column`` exactly ``reach`` earlier, or null if no row has that timestamp."""

    column: str
    reach: dt.timedelta

    def over(self, keys: Sequence[str]) -> Column:
        window = _window_until(keys, self.reach)
        is_exact_match = F.last("_at").over(window) == col("_at") - _to_micros(
            self.reach
        )
        return when(is_exact_match, F.last(as_column(self.column)).over(window))


def add_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, TrailingMean | LaggedValue],
    expected_rows: int | None = None,
) -> DataFrame:
    """Add ``columns`` computed over lookback windows, which are time-based rather than row-based.

    Rows near the end of a block are replicated into the next block, so only one shuffle is needed.

    The partition count scales with ``expected_rows`` to keep per-task memory bounded as the table
    grows. It does not affect the result. If it is omitted, ``rows`` is counted first.
    """
    if expected_rows is None:
        expected_rows = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(expected_rows / _ROWS_PER_TASK))
    max_lookback = max(column.reach for column in columns.values())
    block = max(BLOCK, max_lookback)
    last_target_block = floor_to(
        col("_at") + _to_micros(max_lookback), _to_micros(block)
    )
    target_blocks = sequence("_block", last_target_block, lit(_to_micros(block)))
    partition_keys = [*quote_identifiers(keys), "_host"]
    return (
        _assign_time_blocks(rows, time, block)
        .withColumn("_host", explode(target_blocks))
        .repartition(num_partitions, *partition_keys)
        .withColumns(
            {name: column.over(partition_keys) for name, column in columns.items()}
        )
        .filter(col("_host") == col("_block"))
        .drop("_at", "_block", "_host")
    )


def _consecutive_points(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Pair each row's time and value (``_left``) with the next row's, if any (``_right``)."""

    def make_point(ts: Column, value: Column) -> Column:
        return struct(ts.alias("at"), value.alias("value"))

    current_point = make_point(col("_at"), value)
    next_point = lead(current_point).over(
        Window.partitionBy(*keys, "_block").orderBy("_at")
    )
    within_blocks = rows.select(
        *keys, current_point.alias("_left"), next_point.alias("_right")
    )

    first = make_point(F.min("_at"), min_by(value, "_at"))
    last = make_point(F.max("_at"), max_by(value, "_at"))
    next_first = lead(first).over(Window.partitionBy(*keys).orderBy("_block"))
    across_blocks = rows.groupBy(*keys, "_block").agg(
        last.alias("_left"), next_first.alias("_right")
    )
    return within_blocks.dropna(subset="_right").unionByName(
        across_blocks.drop("_block")
    )


def fill_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    step: dt.timedelta,
    max_gap: dt.timedelta,
) -> DataFrame:
    """Resample to one row per ``step`` from each key's first observation to its last.

    Observations are non-null values aligned to the grid, and their ``origin`` is ``observed``.
    Values between observations at most ``max_gap`` apart are linearly interpolated and marked
    ``filled``. The rest are marked ``missing``.
    """
    keys = quote_identifiers(keys)
    step_us = _to_micros(step)
    observed = _assign_time_blocks(rows, time, BLOCK).filter(
        as_column(value).isNotNull() & (col("_at") % step_us == 0)
    )
    segments = _consecutive_points(observed, keys, as_column(value))

    left = col("_left")
    right = col("_right")
    ts = col("_at")
    end_ts = coalesce(right["at"] - step_us, left["at"])
    # Explode in coarse strides first to keep arrays small, even for a gap of centuries.
    stride_us = 4096 * step_us
    grid = segments.withColumn(
        "_stride", explode(sequence(left["at"], end_ts, lit(stride_us)))
    ).withColumn(
        "_at",
        explode(
            sequence(
                "_stride", least(end_ts, col("_stride") + stride_us - 1), lit(step_us)
            )
        ),
    )
    gap_us = right["at"] - left["at"]
    interpolated = left["value"] + (right["value"] - left["value"]) * (
        (ts - left["at"]) / gap_us
    )
    is_observed = ts == left["at"]
    is_fillable = gap_us <= _to_micros(max_gap)
    origin = (
        when(is_observed, "observed").when(is_fillable, "filled").otherwise("missing")
    )
    return grid.select(
        *keys,
        clock_time(ts).alias(time),
        when(is_observed, left["value"]).when(is_fillable, interpolated).alias(value),
        origin.alias("origin"),
    )


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    condition: Column,
    step: dt.timedelta,
    peak_column: str,
) -> DataFrame:
    """Find maximal runs of consecutive rows, exactly ``step`` apart, that satisfy ``condition``.

    Returns each run's ``first_time``, ``last_time``, row count (``rows``), maximum of
    ``peak_column`` (``peak``) and earliest ``peak_time``.
    """
    keys = quote_identifiers(keys)
    step_us = _to_micros(step)

    def assign_run_ids(df: DataFrame, window, continues_run: Column) -> DataFrame:
        with_starts = df.withColumn("_starts", ~coalesce(continues_run, lit(False)))
        return with_starts.withColumn("_run", count_if("_starts").over(window))

    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    flagged = _assign_time_blocks(rows, time, BLOCK).withColumns(
        {
            "_holds": condition,
            "_opens": F.lag("_at").over(block_window).isNull(),
            "_closes": lead("_at").over(block_window).isNull(),
        }
    )
    is_consecutive = F.lag(when(col("_holds"), col("_at"))).over(
        block_window
    ) + step_us == col("_at")
    block_runs = (
        assign_run_ids(flagged, block_window, is_consecutive)
        .filter("_holds")
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("_at").alias("_first"),
            F.max("_at").alias("_last"),
            F.count("*").alias("rows"),
            F.max(
                struct(
                    as_column(peak_column).alias("value"),
                    (-col("_at")).alias("earliness"),
                )
            ).alias("_peak"),
            bool_or("_opens").alias("_opens"),
            bool_or("_closes").alias("_closes"),
        )
        # Runs in a block's interior are complete; only runs at a block boundary need merging.
        .withColumn("_block", when(~(col("_opens") | col("_closes")), col("_block")))
    )
    merge_window = Window.partitionBy(*keys, "_block").orderBy("_first")
    prev_end = F.lag(when(col("_closes"), col("_last"))).over(merge_window)
    return (
        assign_run_ids(
            block_runs,
            merge_window,
            col("_opens") & (prev_end + step_us == col("_first")),
        )
        .groupBy(*keys, "_block", "_run")
        .agg(
            clock_time(F.min("_first")).alias("first_time"),
            clock_time(F.max("_last")).alias("last_time"),
            F.sum("rows").alias("rows"),
            F.max("_peak")["value"].alias("peak"),
            clock_time(-F.max("_peak")["earliness"]).alias("peak_time"),
        )
        .drop("_block", "_run")
    )

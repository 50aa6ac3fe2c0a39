"""Duration and concurrency metrics for task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, shiftright, size, sort_array

from millrace.functions.quantiles import named_quantiles
from millrace.functions.times import SECOND_US
from millrace.operators.intervals import hourly_concurrency
from millrace.operators.ordered import OrderedGroups
from millrace.plans.run_logs.attempts import (
    ATTEMPT_KEY,
    TASK_KEY,
    attempts,
    duration_s,
    duration_us,
    get_successful_attempts,
)


def compute_duration_percentiles(logs: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles, in seconds, of each task's successful attempts."""
    return (
        get_successful_attempts(logs)
        .groupBy(*TASK_KEY)
        .agg(count("*").alias("attempts"), *named_quantiles(duration_s()))
    )


def detect_slowdowns(
    logs: DataFrame, factor: float = 2, window_size: int = 10, min_samples: int = 5
) -> DataFrame:
    """Find successful attempts that took over ``factor`` times their task's rolling median.

    The median covers the previous ``window_size`` successful attempts. An attempt is checked only
    if that window contains at least ``min_samples`` attempts.
    """
    durations = get_successful_attempts(logs).select(
        *ATTEMPT_KEY, "started_at", duration_us().alias("micros")
    )
    sorted_samples = sort_array("before")
    sample_count = size("before")
    middle_values = [
        get(sorted_samples, shiftright(position, 1))
        for position in (sample_count - 1, sample_count)
    ]
    median = (middle_values[0] + middle_values[1]) / 2
    return (
        OrderedGroups(durations, TASK_KEY, ["started_at", "run_id", "attempt"])
        .with_previous("micros", window_size, "before")
        .filter((sample_count >= min_samples) & (col("micros") > factor * median))
        .select(
            *ATTEMPT_KEY,
            (col("micros") / SECOND_US).alias("duration_s"),
            (median / SECOND_US).alias("baseline_s"),
        )
    )


def compute_peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return the active attempt count, peak concurrency and busy seconds for each UTC hour."""
    hourly_stats = hourly_concurrency(attempts(logs), "started_at", "ended_at")
    return hourly_stats.withColumnRenamed("intervals", "attempts")

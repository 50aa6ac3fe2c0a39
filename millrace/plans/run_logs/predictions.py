"""Predict an attempt's outcome and duration before it starts.

Features are point-in-time correct in both training and inference: they use only the task's attempts
that ended before the predicted attempt started. Holdout scores therefore reflect production use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    unix_micros,
    zeroifnull,
)

from millrace.functions.times import MINUTE_US, floor_to, utc_midnight
from millrace.operators.lookup import lookup_join
from millrace.operators.models import fit_linear, fit_logistic, probability_scores
from millrace.plans.run_logs.attempts import (
    ATTEMPT_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    attempts,
    duration_s,
    get_successful_attempts,
)
from millrace.session import materialize

TASK_KINDS = ("python", "shell", "sql", "http", "branch")

# Lookback window sizes, counting only minutes in which the task completed an attempt.
_RECENT_MINUTES = (1, 4)


def _build_task_histories(completed: DataFrame) -> DataFrame:
    """Compute the ``count`` and ``total`` of previously completed values per task and minute.

    ``count_<n>`` and ``total_<n>`` cover only the last ``n`` minutes with a completed attempt.
    Pre-aggregation limits each task's window to one row per minute, regardless of volume.
    """
    ends = completed.select(*TASK_KEY, _floor_to_minute("ended_at"), "value")
    starts = completed.select(*TASK_KEY, _floor_to_minute("started_at"))
    task_window = Window.partitionBy(*TASK_KEY)
    preceding_window = task_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    frames = {"": preceding_window}
    frames |= {
        f"_{n}": task_window.orderBy("turn").rangeBetween(-n, -1)
        for n in _RECENT_MINUTES
    }
    sums = [
        zeroifnull(F.sum(name).over(frame)).alias(name + suffix)
        for name in ("count", "total")
        for suffix, frame in frames.items()
    ]
    return (
        ends.unionByName(starts, allowMissingColumns=True)
        .groupBy(*TASK_KEY, "minute")
        .agg(F.count("value").alias("count"), F.sum("value").alias("total"))
        .withColumn("turn", F.count("total").over(preceding_window))
        .select(*TASK_KEY, "minute", *sums)
    )


def _floor_to_minute(timestamp_col: str) -> Column:
    return floor_to(unix_micros(timestamp_col), MINUTE_US).alias("minute")


def _with_history(completed: DataFrame, tasks: DataFrame, value: Column) -> DataFrame:
    """Add ``value``, the task kind and the task's history as of each attempt's start."""
    completed = materialize(completed.withColumn("value", value))
    # The histories are already partitioned by task, so joining task_kind does not reshuffle them.
    histories = _build_task_histories(completed).join(
        tasks.select(*TASK_KEY, "task_kind"), list(TASK_KEY), "left"
    )
    starts = completed.select("*", _floor_to_minute("started_at"))
    return lookup_join(starts, histories, [*TASK_KEY, "minute"])


def _one_hot_task_kind() -> list[Column]:
    return [col("task_kind").eqNullSafe(kind).cast("double") for kind in TASK_KINDS]


def _split_train_test(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    df = materialize(df)
    cutoff_ts = utc_midnight(lit(cutoff))
    return df.filter(col("ended_at") < cutoff_ts), df.filter(
        col("started_at") >= cutoff_ts
    )


def _recent_deviations(baseline: Column) -> list[Column]:
    """Return recent mean deviations from ``baseline``, shrunk toward 0 for small samples."""
    recent = [(col(f"count_{n}"), col(f"total_{n}")) for n in _RECENT_MINUTES]
    return [(total - baseline * count) / (count + 1) for count, total in recent]


def predict_failures(logs: DataFrame, tasks: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the failure ``risk`` of first attempts from ``cutoff`` on with logistic regression.

    The long-term failure rate identifies flaky tasks, and recent attempts indicate ongoing outages.
    """
    history = _with_history(attempts(logs), tasks, col("failed").cast("double"))
    train_df, test_df = _split_train_test(history.filter(col("attempt") == 1), cutoff)
    # Smooth toward a 5% prior failure rate for tasks with little or no history.
    rate = (col("total") + 0.25) / (col("count") + 5)
    features = [
        log(rate / (1 - rate)),
        rate,
        *_recent_deviations(rate),
        *_one_hot_task_kind(),
    ]
    risk = fit_logistic(train_df, features, col("failed"))
    return test_df.select(*TASK_RUN_KEY, "failed", risk.alias("risk"))


def evaluate_failure_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of the predicted risks."""
    return probability_scores(predictions, "risk", "failed")


def predict_durations(logs: DataFrame, tasks: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return ``predicted_s`` and ``actual_s`` for each successful attempt from ``cutoff`` on.

    The linear model is fitted on log duration, so short and long tasks carry similar weight.
    Predictions for tasks with no history fall back to the task kind.
    """
    history = _with_history(get_successful_attempts(logs), tasks, log1p(duration_s()))
    train_df, test_df = _split_train_test(history, cutoff)
    baseline = zeroifnull(try_divide("total", "count"))
    is_cold_start = (col("count") == 0).cast("double")
    features = [
        baseline,
        *_recent_deviations(baseline),
        is_cold_start,
        *[is_cold_start * flag for flag in _one_hot_task_kind()],
    ]
    predicted = expm1(greatest(fit_linear(train_df, features, col("value")), lit(0.0)))
    return test_df.select(
        *ATTEMPT_KEY, duration_s().alias("actual_s"), predicted.alias("predicted_s")
    )


def evaluate_duration_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute duration error, in seconds and on a log scale."""
    return predictions.agg(
        F.count("*").alias("attempts"),
        avg(F.abs(col("predicted_s") - col("actual_s"))).alias("error_s"),
        avg(F.abs(log1p("predicted_s") - log1p("actual_s"))).alias("log_error"),
    )

"""Task reliability metrics: retries, failure streaks and time lost to failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from millrace.functions.times import SECOND_US, seconds_between
from millrace.operators.lookup import lookup_join
from millrace.operators.ordered import OrderedGroups
from millrace.operators.totals import sum_or_zero
from millrace.plans.run_logs.attempts import (
    TASK_KEY,
    TASK_RUN_KEY,
    attempts,
    duration_us,
    task_run_key,
    summarize_task_runs,
)

# Defaults for tasks that do not configure a retry policy.
DEFAULT_RETRIES = 0
DEFAULT_RETRY_DELAY_S = 300


def _aggregate_task_run_outcomes(logs: DataFrame) -> DataFrame:
    outcome = (
        when(max_by("failed", "attempt"), "failed")
        .when(bool_or("failed"), "recovered")
        .otherwise("succeeded")
    )
    return (
        attempts(logs)
        .groupBy(*task_run_key(logs))
        .agg(
            count("*").alias("attempts"),
            count_if("failed").alias("failed_attempts"),
            F.max("attempt").alias("last_attempt"),
            outcome.alias("outcome"),
            seconds_between(F.min("started_at"), F.max("ended_at")).alias("elapsed_s"),
            sum_or_zero(when(col("failed"), duration_us())).alias("lost_us"),
        )
    )


def summarize_retries(logs: DataFrame) -> DataFrame:
    """Return each task run's attempt counts and outcome: succeeded, recovered or failed."""
    return _aggregate_task_run_outcomes(logs).drop("lost_us")


def compute_task_reliability(logs: DataFrame) -> DataFrame:
    """Compute each task's failed and recovered runs, failure rate and time lost to failures."""
    return (
        _aggregate_task_run_outcomes(logs)
        .groupBy(*TASK_KEY)
        .agg(
            count("*").alias("runs"),
            count_if(col("outcome") == "failed").alias("failed_runs"),
            count_if(col("outcome") == "recovered").alias("recovered_runs"),
            (F.sum("failed_attempts") / F.sum("attempts")).alias("failure_rate"),
            (F.sum("lost_us") / SECOND_US).alias("lost_s"),
        )
    )


def audit_retry_policy(logs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Flag retries that exceeded the task's retry limit or started before its delay elapsed."""
    # Emit each attempt under its own number and the next, to get the previous end time in one scan.
    attempt_no = col("attempt").cast("bigint")
    is_current = col("attempt") == col("reported_to")
    current_start = F.max(when(is_current, col("started_at")))
    previous_end = F.max(when(~is_current, col("ended_at")))
    retries = (
        attempts(logs)
        .withColumn("reported_to", explode(array(attempt_no, attempt_no + 1)))
        .filter(col("reported_to") > 1)
        .groupBy(*TASK_RUN_KEY, "reported_to")
        .agg(
            F.max(when(is_current, col("attempt"))).alias("attempt"),
            seconds_between(previous_end, current_start).alias("wait_s"),
        )
        .dropna(subset="attempt")
    )
    max_retries = coalesce("retries", lit(DEFAULT_RETRIES))
    delay = coalesce("retry_delay_s", lit(DEFAULT_RETRY_DELAY_S))
    policies = tasks.select(*TASK_KEY, "retries", "retry_delay_s")
    return lookup_join(retries, policies, TASK_KEY, stored=True).select(
        *TASK_RUN_KEY,
        "attempt",
        (col("attempt") - 1 > max_retries).alias("over_limit"),
        "wait_s",
        (col("wait_s") < delay).alias("too_soon"),
    )


def find_failure_streaks(logs: DataFrame) -> DataFrame:
    """Find each task's streaks of consecutive failed runs and their recovery times.

    Uses gaps-and-islands grouping: the failed runs in a streak and the successful run that ends it
    all have the same number of preceding successful runs.
    """
    failed = col("failed")
    failed_run = when(failed, struct("started_at", "run_id"))
    return (
        OrderedGroups(summarize_task_runs(logs), TASK_KEY, ["started_at", "run_id"])
        .with_sums_before({"good_runs": (~failed).cast("int")})
        .groupBy(*TASK_KEY, "good_runs")
        .agg(
            F.min(failed_run)["run_id"].alias("first_run_id"),
            F.max(failed_run)["run_id"].alias("last_run_id"),
            count_if(failed).alias("runs"),
            F.min("started_at").alias("started_at"),
            F.max(when(~failed, col("ended_at"))).alias("recovered_at"),
        )
        .filter(col("runs") > 0)
        .drop("good_runs")
    )

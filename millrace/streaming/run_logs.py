"""Incrementally update task states, error rates and incidents as log records arrive."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from millrace.functions.times import DAY_US, MINUTE_US, floor_to, utc_date
from millrace.operators.intervals import merge_intervals
from millrace.operators.ranking import latest_per_group
from millrace.plans.run_logs.attempts import (
    ATTEMPT_KEY,
    RECORD_KEY,
    RUN_KEY,
    TASK_RUN_KEY,
    to_record_bitmaps,
    count_set_bits,
    is_error,
    merge_words,
    summarize_bitmaps,
)
from millrace.plans.workflows.runs import logical_time
from millrace.sources.versioned import BatchId, VersionedTable
from millrace.streaming.incremental import (
    date_partition,
    first_arrivals,
    process_and_read_result,
    refresh_derived_table,
)

_HALF_HOUR_US = 30 * MINUTE_US

# Number of hash partitions for runs without a logical time.
_UNDATED_PARTITIONS = 64


def _get_latest_attempts(words: DataFrame) -> DataFrame:
    attempts_df = summarize_bitmaps(words).select(
        *ATTEMPT_KEY,
        "started_at",
        col("ended_at").alias("last_seen"),
        "records",
        "failed",
    )
    return latest_per_group(attempts_df, TASK_RUN_KEY, ["attempt"])


def update_task_states(logs: DataFrame, folder: str) -> DataFrame:
    """Maintain each task run's latest attempt and its outcome in ``<folder>/states``.

    ``<folder>/words`` stores bitmaps of the records already seen, using one bit per record.
    """
    undated_partition = -1 - pmod(F.hash(*RUN_KEY), lit(_UNDATED_PARTITIONS))
    run_partition = coalesce(
        date_partition(utc_date(logical_time())), undated_partition
    )
    bitmaps_table = VersionedTable(logs.sparkSession, f"{folder}/words", run_partition)
    states_table = VersionedTable(logs.sparkSession, f"{folder}/states", run_partition)
    return refresh_derived_table(
        to_record_bitmaps(logs),
        folder,
        bitmaps_table,
        merge_words,
        states_table,
        _get_latest_attempts,
    )


def _merge_half_hour_buckets(bits: DataFrame) -> DataFrame:
    return merge_words(bits, by=["half_hour", "day"])


def _aggregate_sliding_windows(words: DataFrame) -> DataFrame:
    window_starts = [
        timestamp_micros(col("half_hour") - offset_us)
        for offset_us in (0, _HALF_HOUR_US)
    ]
    return (
        words.withColumn("window_start", explode(array(*window_starts)))
        .filter(utc_date("window_start") == col("day"))
        .groupBy("dag_id", "window_start")
        .agg(count_set_bits("records"), count_set_bits("errors"))
        .withColumn("error_rate", col("errors") / col("records"))
    )


def update_error_rates(logs: DataFrame, folder: str) -> DataFrame:
    """Maintain each workflow's sliding-window error rate in ``<folder>/windows``.

    Windows last one hour and slide every 30 minutes. ``<folder>/words`` stores each half-hour
    bucket's record bitmaps under the start date of every window that covers it, so a day's first
    bucket is also stored in the previous day's partition.
    """
    spark = logs.sparkSession
    bitmaps_table = VersionedTable(spark, f"{folder}/words", date_partition("day"))
    windows_table = VersionedTable(
        spark, f"{folder}/windows", date_partition(utc_date("window_start"))
    )
    day = utc_date("started_at")
    is_first_bucket = col("half_hour") % DAY_US == 0
    bitmaps_df = (
        to_record_bitmaps(logs)
        .withColumn("half_hour", floor_to(unix_micros("started_at"), _HALF_HOUR_US))
        .withColumn(
            "day",
            explode(when(is_first_bucket, array(day, day - 1)).otherwise(array(day))),
        )
    )
    return refresh_derived_table(
        bitmaps_df,
        folder,
        bitmaps_table,
        _merge_half_hour_buckets,
        windows_table,
        _aggregate_sliding_windows,
    )


def update_incidents(logs: DataFrame, folder: str, gap_minutes: int = 10) -> DataFrame:
    """Sessionize each workflow's errors at most ``gap_minutes`` apart into ``<folder>/incidents``.

    A late-arriving error can extend an incident or merge two. Incidents are partitioned by the week
    in which they end, and weeks that ended well before the earliest new error are not rewritten.
    """
    end_week = trunc(utc_date("last_at"), "week")
    incidents_table = VersionedTable(logs.sparkSession, f"{folder}/incidents", end_week)
    gap_us = gap_minutes * MINUTE_US
    lookback = dt.timedelta(weeks=math.ceil(gap_us / (7 * DAY_US)))

    def merge_incidents(new_incidents_df: DataFrame, batch: BatchId | None) -> None:
        new_weeks = set(
            map(dt.date.fromisoformat, incidents_table.partitions_of(new_incidents_df))
        )
        earliest_week = min(new_weeks, default=dt.date.max)
        existing_weeks = map(dt.date.fromisoformat, incidents_table.partitions())
        affected_weeks = new_weeks | {
            week for week in existing_weeks if earliest_week - week <= lookback
        }
        intervals_df = incidents_table.read(
            affected_weeks, like=new_incidents_df
        ).unionByName(new_incidents_df)
        merged_df = merge_intervals(
            intervals_df, ["dag_id"], "first_at", "last_at", gap_us, ["errors", "kills"]
        )
        incidents_table.overwrite(merged_df, affected_weeks, batch)

    def process_batch(batch_df: DataFrame, batch: BatchId | None) -> None:
        with first_arrivals(batch_df, RECORD_KEY, "day", folder, batch) as new_df:
            interval_bounds = [
                col("ts").alias(name) for name in ("first_at", "last_at")
            ]
            merge_incidents(
                new_df.select(
                    "dag_id", *interval_bounds, lit(1).alias("errors"), "kills"
                ),
                batch,
            )

    kill_flag = col("signal_name").isNotNull().cast("int").alias("kills")
    errors_df = logs.filter(is_error()).select(
        *RECORD_KEY, "ts", utc_date("ts").alias("day"), kill_flag
    )
    return process_and_read_result(errors_df, folder, process_batch, incidents_table)

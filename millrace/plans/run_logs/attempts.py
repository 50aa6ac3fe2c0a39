"""Aggregate log records into attempts and task runs.

Records arrive out of order and success is rarely logged, so an attempt spans its earliest to its
latest timestamp and counts as failed if any record is an error. These aggregates are unaffected by
duplicate records, which avoids a shuffle to deduplicate the logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    when,
)

from millrace.functions.times import micros_between, seconds_between

RUN_KEY = ("dag_id", "run_id")
TASK_KEY = ("dag_id", "task_id")
TASK_RUN_KEY = (*RUN_KEY, "task_id")
ATTEMPT_KEY = (*TASK_RUN_KEY, "attempt")
RECORD_KEY = (*ATTEMPT_KEY, "record_no")

# The log levels that mark an attempt as failed.
ERROR_LEVELS = ("error", "critical")


def task_run_key(df: DataFrame) -> list[str]:
    """Return the task run key columns, including ``map_index`` for mapped tasks if present."""
    return [*TASK_RUN_KEY, *{"map_index"}.intersection(df.columns)]


def is_error() -> Column:
    """Return whether a record reports a failure."""
    return col("log_level").isin(*ERROR_LEVELS)


def is_warning() -> Column:
    """Return whether a record is a warning."""
    return col("log_level") == "warning"


def duration_us() -> Column:
    """Return the duration of an attempt, task run or run in microseconds."""
    return micros_between("started_at", "ended_at")


def duration_s() -> Column:
    """Return the duration of an attempt, task run or run in seconds."""
    return seconds_between("started_at", "ended_at")


def span(start_col: str = "started_at", end_col: str = "ended_at") -> list[Column]:
    """Return aggregate expressions for a group's ``started_at`` and ``ended_at``."""
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]


def attempts(logs: DataFrame) -> DataFrame:
    """Return one row per attempt with ``started_at``, ``ended_at`` and a ``failed`` flag."""
    by_attempt = logs.groupBy(*task_run_key(logs), "attempt")
    return by_attempt.agg(*span("ts", "ts"), bool_or(is_error()).alias("failed"))


def get_successful_attempts(logs: DataFrame) -> DataFrame:
    """Return the attempts that logged no errors."""
    return attempts(logs).filter(~col("failed")).drop("failed")


def summarize_task_runs(logs: DataFrame) -> DataFrame:
    """Return each task run's overall time range and whether its latest attempt ``failed``."""
    last_failed_attempt = F.max(when(is_error(), col("attempt")))
    return logs.groupBy(*TASK_RUN_KEY).agg(
        *span("ts", "ts"),
        last_failed_attempt.eqNullSafe(F.max("attempt")).alias("failed"),
    )


def record_bitmap_bucket() -> Column:
    """Return a record's bitmap bucket index as ``word``. Each bucket covers 64 record numbers."""
    return shiftright("record_no", 6).alias("word")


def record_bitmask() -> Column:
    """Return a record's bitmask within its bitmap bucket.

    Duplicates set the same bit, so exact distinct counts only require shuffling or storing
    bitmaps rather than individual records.
    """
    return call_function("shiftleft", lit(1).cast("bigint"), pmod("record_no", lit(64)))


def to_record_bitmaps(logs: DataFrame) -> DataFrame:
    """Encode each record as a bit in ``records`` and, by log level, ``warnings`` or ``errors``."""
    bitmask = record_bitmask()
    return logs.select(
        *task_run_key(logs),
        "attempt",
        record_bitmap_bucket(),
        col("ts").alias("started_at"),
        col("ts").alias("ended_at"),
        bitmask.alias("records"),
        when(is_warning(), bitmask).otherwise(0).alias("warnings"),
        when(is_error(), bitmask).otherwise(0).alias("errors"),
    )


def merge_words(bits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge bitmaps with bitwise OR, grouping by attempt, bucket and any extra ``by`` columns."""
    bitmap_aggs = [
        bit_or(name).alias(name) for name in ("records", "warnings", "errors")
    ]
    return bits.groupBy(*task_run_key(bits), "attempt", "word", *by).agg(
        *span(), *bitmap_aggs
    )


def count_set_bits(bitmap_col: str) -> Column:
    """Return an aggregate that counts the distinct records in a column of merged bitmaps."""
    return F.sum(bit_count(bitmap_col)).alias(bitmap_col)


def summarize_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Roll up merged bitmaps by attempt: time range, duration, status, record and warning counts."""
    return bitmaps.groupBy(*task_run_key(bitmaps), "attempt").agg(
        *span(),
        seconds_between(F.min("started_at"), F.max("ended_at")).alias("duration_s"),
        count_set_bits("records"),
        count_set_bits("warnings"),
        bool_or(col("errors") != 0).alias("failed"),
    )


def summarize_attempts(logs: DataFrame) -> DataFrame:
    """Return each attempt's time range, duration, status and distinct record and warning counts."""
    return summarize_bitmaps(merge_words(to_record_bitmaps(logs)))

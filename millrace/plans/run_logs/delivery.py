"""Log delivery completeness and latency, which limit the reliability of all other reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, greatest, lit

from millrace.functions.times import seconds_between
from millrace.plans.run_logs.attempts import (
    ATTEMPT_KEY,
    TASK_RUN_KEY,
    record_bitmask,
    record_bitmap_bucket,
)


def _count_missing(expected_count: Column, actual_count: Column) -> Column:
    return greatest(expected_count - actual_count, lit(0))


def audit_delivery(logs: DataFrame) -> DataFrame:
    """Report distinct records, duplicates, losses and maximum delivery delay for each workflow.

    Records and attempts are numbered from 1, so a gap in the sequence indicates a loss. Losses at
    the end are undetectable, so ``lost_records`` and ``lost_attempts`` are lower bounds.
    """
    max_delay = F.max("max_delay_s").alias("max_delay_s")
    count_aggs = [
        F.sum(name).alias(name) for name in ("records", "repeats", "lost_records")
    ]
    record_count = F.sum("records")
    return (
        logs.groupBy(*ATTEMPT_KEY, record_bitmap_bucket())
        .agg(
            bit_count(bit_or(record_bitmask())).alias("records"),
            count("*").alias("rows"),
            F.max("record_no").alias("highest"),
            F.max(seconds_between("ts", "shipped_at")).alias("max_delay_s"),
        )
        .groupBy(*ATTEMPT_KEY)
        .agg(
            record_count.alias("records"),
            (F.sum("rows") - record_count).alias("repeats"),
            _count_missing(F.max("highest"), record_count).alias("lost_records"),
            max_delay,
        )
        .groupBy(*TASK_RUN_KEY)
        .agg(
            *count_aggs,
            _count_missing(F.max("attempt"), count("*")).alias("lost_attempts"),
            max_delay,
        )
        .groupBy("dag_id")
        .agg(*count_aggs, F.sum("lost_attempts").alias("lost_attempts"), max_delay)
    )

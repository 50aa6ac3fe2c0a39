"""Workflow runs, their logical times and their schedules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    date_sub,
    datediff,
    explode,
    format_string,
    greatest,
    lit,
    regexp_extract,
    sequence,
    substring_index,
    when,
)

from millrace.functions.formats import ds, ds_add, ds_compact
from millrace.functions.times import MINUTE_US, parse_instant, seconds_between, utc_date
from millrace.operators.lookup import lookup_join
from millrace.operators.periods import period_days, period_start, select_due
from millrace.operators.reshape import fan_out
from millrace.plans.run_logs.attempts import (
    RECORD_KEY,
    RUN_KEY,
    duration_us,
    span,
    summarize_task_runs,
)

# Maps each supported schedule to its period. Workflows with other schedules are never due.
SCHEDULE_PERIODS = {
    "@daily": "day",
    "0 0 * * *": "day",
    "P1D": "day",
    "@weekly": "week",
}

# Label and command templates for a run's fan-out work items; {} is the item number.
WORK_ITEM_TEMPLATES = {"task_label": "task_{}", "command": "echo Task {}"}

_RUN_ID_PATTERN = (
    r"\A(?:scheduled|manual)__(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)\+00:00\z"
)


def logical_time() -> Column:
    """Parse the logical time (not the actual start time) from ``run_id``; null if it has none."""
    return parse_instant(concat(regexp_extract("run_id", _RUN_ID_PATTERN, 1), lit("Z")))


def _get_scheduled_workflows(workflows: DataFrame) -> DataFrame:
    schedule_period = coalesce(
        *[
            when(col("schedule") == schedule, period)
            for schedule, period in SCHEDULE_PERIODS.items()
        ]
    )
    return workflows.filter(col("schedule").isin(*SCHEDULE_PERIODS)).select(
        "dag_id",
        schedule_period.alias("every"),
        "start_date",
        coalesce("catchup", lit(False)).alias("catchup"),
    )


def build_date_macros(logs: DataFrame) -> DataFrame:
    """Return each run's type and the template date macros for its logical date."""
    logical_date = col("logical_date")
    return (
        logs.select(*RUN_KEY)
        .distinct()
        .withColumn("logical_date", utc_date(logical_time()))
        .select(
            *RUN_KEY,
            when(logical_date.isNotNull(), substring_index("run_id", "__", 1)).alias(
                "run_type"
            ),
            ds(logical_date).alias("ds"),
            ds_compact(logical_date).alias("ds_compact"),
            ds_add(logical_date, 7).alias("ds_plus_7"),
        )
    )


def generate_work_items(
    logs: DataFrame, count: int = 5, templates: Mapping[str, str] = WORK_ITEM_TEMPLATES
) -> DataFrame:
    """Generate ``count`` numbered work items per run. Commands are rendered but never executed."""
    return fan_out(logs.select(*RUN_KEY).distinct(), count, templates)


def summarize_runs(logs: DataFrame, workflows: DataFrame) -> DataFrame:
    """Summarize each run's outcome, time range, lag behind its logical time and timeout status."""
    runs = (
        summarize_task_runs(logs)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("tasks"),
            count_if("failed").alias("failed_tasks"),
            *span(),
        )
    )
    timed_out = duration_us() > col("timeout_minutes").cast("bigint") * MINUTE_US
    timeouts = workflows.select("dag_id", "timeout_minutes")
    return lookup_join(runs, timeouts, ["dag_id"], stored=True).select(
        *runs.columns,
        seconds_between(logical_time(), "started_at").alias("lag_s"),
        coalesce(timed_out, lit(False)).alias("timed_out"),
    )


def get_due_records(logs: DataFrame, workflows: DataFrame, as_of: dt.date) -> DataFrame:
    """Return records in each workflow's ``as_of`` period, plus earlier ones if catchup is on."""
    scheduled = lookup_join(
        logs, _get_scheduled_workflows(workflows), ["dag_id"], "inner", stored=True
    )
    due_records = select_due(
        scheduled, "ts", col("every"), as_of, col("start_date"), col("catchup")
    )
    return due_records.select(*RECORD_KEY, "period_start").distinct()


def find_missed_runs(
    logs: DataFrame, workflows: DataFrame, range_start: dt.date, range_end: dt.date
) -> DataFrame:
    """Find scheduled runs from ``range_start`` through ``range_end`` that have no log records.

    ``will_run`` marks runs that will be backfilled: all of them if catchup is enabled, otherwise
    only the run for the latest due date.
    """
    period = col("every")
    earliest_date = greatest("start_date", lit(range_start))
    expected_runs = (
        _get_scheduled_workflows(workflows)
        .withColumn("last_due", period_start(lit(range_end), period))
        .filter(col("last_due") >= earliest_date)
        .withColumn(
            "days_back",
            explode(
                sequence(
                    lit(0), datediff("last_due", earliest_date), period_days(period)
                )
            ),
        )
        .withColumn("due_date", date_sub("last_due", "days_back"))
        .withColumn(
            "run_id", format_string("scheduled__%sT00:00:00+00:00", ds("due_date"))
        )
    )
    actual_runs = (
        logs.filter(col("run_id").startswith("scheduled__")).select(*RUN_KEY).distinct()
    )
    will_run = col("catchup") | (col("days_back") == 0)
    return expected_runs.join(actual_runs, list(RUN_KEY), "anti").select(
        "dag_id", "due_date", will_run.alias("will_run")
    )

"""Workflow reports over a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.run_logs.attempts import TASK_RUN_KEY
from millrace.plans.workflows import runs, values
from millrace.sources.datasets import load


def _load_logs_and_dataset(
    spark: SparkSession, data_dir: str, dataset: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "task_logs"), load(spark, data_dir, dataset)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's outcome, time range and lag, and whether it exceeded its timeout."""
    return runs.summarize_runs(*_load_logs_and_dataset(spark, data_dir, "dags"))


def run_date_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's logical date as template date macros."""
    return runs.build_date_macros(load(spark, data_dir, "task_logs"))


def fan_out_tasks(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Generate ``count`` numbered work items for each run."""
    return runs.generate_work_items(load(spark, data_dir, "task_logs"), count)


def select_due_records(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 4, 20)
) -> DataFrame:
    """Return each workflow's log records in the schedule periods that are due at ``as_of``."""
    return runs.get_due_records(*_load_logs_and_dataset(spark, data_dir, "dags"), as_of)


def missed_runs(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2026, 4, 1),
    end_date: dt.date = dt.date(2026, 4, 30),
) -> DataFrame:
    """Find each workflow's missed scheduled runs from ``start_date`` through ``end_date``."""
    return runs.find_missed_runs(
        *_load_logs_and_dataset(spark, data_dir, "dags"), start_date, end_date
    )


def attach_passed_value(
    spark: SparkSession,
    data_dir: str,
    producer: str = "push_task",
    key: str = "message",
) -> DataFrame:
    """Join each task run to the value that ``producer`` stored under ``key`` in the same run."""
    logs, passed_values = _load_logs_and_dataset(spark, data_dir, "passed_values")
    return values.attach_value(
        logs.select(*TASK_RUN_KEY).distinct(), passed_values, producer, key
    )


def returned_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the named fields of each task's return value as typed columns."""
    return values.extract_returned_fields(load(spark, data_dir, "passed_values"))


def branch_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the downstream tasks selected by each branch decision with those that ran."""
    logs, tasks = _load_logs_and_dataset(spark, data_dir, "dag_tasks")
    return values.audit_branch_decisions(
        load(spark, data_dir, "passed_values"), tasks, logs
    )

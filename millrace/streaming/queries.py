"""Run each streaming job over all available input in a data directory, using a new work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from millrace.session import new_work_folder
from millrace.sources.datasets import dataset_path, load, read_dataset_stream
from millrace.streaming import air_quality, employees, orders, run_logs


def _read_dataset_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_dataset_stream(spark, dataset_path(data_dir, name), name)


def order_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order totals per account, handling duplicate and late-arriving documents."""
    work_dir = new_work_folder(spark, "daily-totals")
    return orders.update_daily_totals(
        _read_dataset_stream(spark, data_dir, "order_docs"), work_dir
    )


def air_quality_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest and return the hourly readings of every usable response."""
    work_dir = new_work_folder(spark, "air-hours")
    return air_quality.ingest_new_responses(
        _read_dataset_stream(spark, data_dir, "aq_responses"), work_dir
    )


def air_quality_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with an unhealthy AQI according to the latest snapshots."""
    work_dir = new_work_folder(spark, "air-alerts")
    return air_quality.update_alerts(
        _read_dataset_stream(spark, data_dir, "aq_snapshots"), work_dir
    )


def task_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attempt and outcome of every task run."""
    work_dir = new_work_folder(spark, "task-states")
    return run_logs.update_task_states(
        _read_dataset_stream(spark, data_dir, "task_logs"), work_dir
    )


def error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's log error rate over sliding one-hour windows."""
    work_dir = new_work_folder(spark, "error-rates")
    return run_logs.update_error_rates(
        _read_dataset_stream(spark, data_dir, "task_logs"), work_dir
    )


def error_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each workflow's error records into incidents."""
    work_dir = new_work_folder(spark, "incidents")
    return run_logs.update_incidents(
        _read_dataset_stream(spark, data_dir, "task_logs"), work_dir
    )

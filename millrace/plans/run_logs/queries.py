"""Run log jobs and reports over a data directory. Jobs write to a new work directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.routing import write_branches
from millrace.plans.run_logs import (
    attempts,
    durations,
    files,
    messages,
    predictions,
    reliability,
)
from millrace.plans.run_logs.delivery import audit_delivery
from millrace.session import new_work_folder
from millrace.sources.datasets import load
from millrace.sources.reports import report_scores

# Models are trained on attempts before this date and evaluated on the rest.
DEFAULT_CUTOFF = dt.date(2026, 4, 24)


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "task_logs")


def _load_logs_and_tasks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_logs(spark, data_dir), load(spark, data_dir, "dag_tasks")


def run_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log lines as typed records, quarantining malformed lines."""
    output_dir = new_work_folder(spark, "run-logs")
    return files.ingest_logs(load(spark, data_dir, "log_files"), output_dir)


def run_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw logs, write the reports and return a summary of each attempt."""
    output_dir = new_work_folder(spark, "log-reports")
    files.ingest_logs(load(spark, data_dir, "log_files"), output_dir)
    return files.write_log_reports(spark, output_dir)


def import_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which workflow files fail to import, when, and with what exception."""
    return files.summarize_import_health(load(spark, data_dir, "log_files"))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing records, duplicates and log delivery delay per workflow."""
    return audit_delivery(_load_logs(spark, data_dir))


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log records to one directory per branch, and return each record's branch."""
    routed = messages.classify_records(_load_logs(spark, data_dir))
    stored = write_branches(routed, new_work_folder(spark, "branches"))
    return stored.select(*attempts.RECORD_KEY, "branch")


def attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time range, record count and outcome of each attempt."""
    return attempts.summarize_attempts(_load_logs(spark, data_dir))


def retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attempt count and final outcome of each task run."""
    return reliability.summarize_retries(_load_logs(spark, data_dir))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each task fails or needs a retry, and the time lost to failures."""
    return reliability.compute_task_reliability(_load_logs(spark, data_dir))


def retry_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each retry against its task's retry limit and retry delay."""
    return reliability.audit_retry_policy(*_load_logs_and_tasks(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each task's streaks of consecutive failed runs and their recovery times."""
    return reliability.find_failure_streaks(_load_logs(spark, data_dir))


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration percentiles for each task."""
    return durations.compute_duration_percentiles(_load_logs(spark, data_dir))


def task_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts that took more than twice their task's rolling median duration."""
    return durations.detect_slowdowns(_load_logs(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent attempts per hour."""
    return durations.compute_peak_concurrency(_load_logs(spark, data_dir))


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by type, message and innermost frame."""
    return messages.summarize_errors(_load_logs(spark, data_dir))


def error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failures with different messages by their likely root cause."""
    return messages.cluster_error_families(_load_logs(spark, data_dir))


def frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent log message templates."""
    return messages.find_frequent_messages(_load_logs(spark, data_dir))


def task_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the failure risk of first attempts from ``cutoff`` on, and report model metrics."""
    risks = predictions.predict_failures(*_load_logs_and_tasks(spark, data_dir), cutoff)
    report_scores(
        predictions.evaluate_failure_predictions(risks),
        new_work_folder(spark, "failure-scores"),
    )
    return risks


def task_duration_estimate(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the duration of successful attempts from ``cutoff`` on, and report error metrics."""
    estimates = predictions.predict_durations(
        *_load_logs_and_tasks(spark, data_dir), cutoff
    )
    report_scores(
        predictions.evaluate_duration_predictions(estimates),
        new_work_folder(spark, "duration-scores"),
    )
    return estimates

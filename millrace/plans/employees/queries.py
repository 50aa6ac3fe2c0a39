"""Employee jobs and reports over a data directory. Jobs write to a new work directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from millrace.plans.employees import reports
from millrace.plans.employees.deliveries import EMPLOYEE_KEY
from millrace.session import new_work_folder
from millrace.sources.database import embedded_connection, find_connection
from millrace.sources.datasets import load
from millrace.sources.outputs import replace_output

CONNECTION_NAME = "employees"


def _load_employees_and_staging(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "employees"), load(spark, data_dir, "employee_staging")


def employee_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's rejection reason, or its inserted and updated key counts."""
    downloads = load(spark, data_dir, "employee_files")
    return reports.audit_loads(load(spark, data_dir, "employees"), downloads)


def employee_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates produced by the staged batches, excluding no-op updates."""
    return reports.build_change_feed(*_load_employees_and_staging(spark, data_dir))


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table with every daily version of each employee."""
    history_df = reports.build_history(*_load_employees_and_staging(spark, data_dir))
    return replace_output(history_df, new_work_folder(spark, "employee-history"))


def employee_as_of(
    spark: SparkSession, data_dir: str, as_of_date: dt.date = dt.date(2026, 4, 7)
) -> DataFrame:
    """Return the state of the employee table at the end of ``as_of_date``."""
    return reports.get_employees_as_of(
        *_load_employees_and_staging(spark, data_dir), as_of_date
    )


def employee_company_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose incoming company name differs from the stored one."""
    return reports.find_company_drift(*_load_employees_and_staging(spark, data_dir))


def employee_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who have not appeared in an accepted batch for a week."""
    return reports.find_stale_rows(*_load_employees_and_staging(spark, data_dir))


def company_leave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize headcount and leave per company after processing all staged batches."""
    return reports.summarize_leave(*_load_employees_and_staging(spark, data_dir))

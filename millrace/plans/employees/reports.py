"""Reports on employee loads, change history, and data that upserts leave out of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    get,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from millrace.operators.merge import net_changes
from millrace.operators.ordered import OrderedGroups
from millrace.operators.totals import sum_or_zero
from millrace.plans.employees.deliveries import (
    BATCH_ORDER,
    FILE_ORDER,
    EMPLOYEE_KEY,
    RECORD_COLUMNS,
    UPDATE_COLUMNS,
    get_accepted_rows,
    upsert_accepted_batches,
    file_key_violation,
    parse_downloads,
)
from millrace.session import materialize


def _union_versions(employees: DataFrame, staged: DataFrame) -> DataFrame:
    """Union accepted and existing rows. Existing rows have null batch columns and sort first."""
    return get_accepted_rows(staged).unionByName(
        employees.select(*RECORD_COLUMNS), allowMissingColumns=True
    )


def audit_loads(employees: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each download's rejection reason or its counts of inserted and updated keys.

    A new key counts as an insert for the first loaded file that contains it. Every other
    occurrence counts as an update, so the files do not need to be replayed.
    """
    outcome = (
        when(col("problem") == "download_failed", "download_failed")
        .when(col("problem").isNotNull(), "malformed")
        .when(file_key_violation().isNotNull(), "key_violation")
        .otherwise("loaded")
    )
    files = materialize(
        parse_downloads(downloads).select(
            *FILE_ORDER,
            outcome.alias("outcome"),
            array_size("records").cast("bigint").alias("records"),
            array_distinct("records.serial_number").alias("keys"),
        )
    )
    is_loaded = col("outcome") == "loaded"
    inserts_per_file = (
        files.filter(is_loaded)
        .select(*FILE_ORDER, explode("keys").alias("serial_number"))
        .groupBy(*EMPLOYEE_KEY)
        .agg(F.min(struct(*FILE_ORDER))["file_id"].alias("file_id"))
        .join(employees, list(EMPLOYEE_KEY), "anti")
        .groupBy("file_id")
        .agg(count("*").alias("inserted"))
    )
    insert_count = coalesce("inserted", lit(0))
    return files.join(inserts_per_file, "file_id", "left").select(
        "file_id",
        "outcome",
        "records",
        insert_count.alias("inserted"),
        when(is_loaded, array_size("keys") - insert_count)
        .otherwise(0)
        .alias("updated"),
    )


def build_change_feed(employees: DataFrame, staged: DataFrame) -> DataFrame:
    """Return accepted inserts and updates with old and new values, excluding no-op updates."""
    state = col("state")
    previous_state = get("before", 0)
    versions = (
        _union_versions(employees, staged)
        .select(*EMPLOYEE_KEY, *BATCH_ORDER, struct(*UPDATE_COLUMNS).alias("state"))
        .distinct()
    )
    return (
        OrderedGroups(versions, EMPLOYEE_KEY, BATCH_ORDER)
        .with_previous("state", 1, "before")
        .filter(col("logical_date").isNotNull() & ~state.eqNullSafe(previous_state))
        .select(
            *EMPLOYEE_KEY,
            *BATCH_ORDER,
            when(previous_state.isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            "state.*",
            *[previous_state[name].alias(f"old_{name}") for name in UPDATE_COLUMNS],
        )
    )


def build_history(employees: DataFrame, staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of end-of-day employee versions, each valid until the next.

    Rows are first aggregated by key and date, which limits each window partition to one row per
    date.
    """
    daily_versions = (
        _union_versions(employees, staged)
        .groupBy(*EMPLOYEE_KEY, "logical_date")
        .agg(
            F.min(struct("feed_id", "company_name"))["company_name"].alias(
                "first_company"
            ),
            max_by(struct(*UPDATE_COLUMNS), struct("feed_id")).alias("state"),
        )
    )
    employee_window = Window.partitionBy(*EMPLOYEE_KEY).orderBy("logical_date")
    return (
        daily_versions.withColumns(
            {
                "company_name": first("first_company").over(employee_window),
                "changed": ~col("state").eqNullSafe(lag("state").over(employee_window)),
            }
        )
        .filter("changed")
        .select(
            *EMPLOYEE_KEY,
            row_number().over(employee_window).alias("version_no"),
            col("logical_date").alias("valid_from"),
            lead("logical_date").over(employee_window).alias("valid_to"),
            "company_name",
            "state.*",
        )
    )


def get_employees_as_of(
    employees: DataFrame, staged: DataFrame, as_of_date: dt.date
) -> DataFrame:
    """Return the employee snapshot at the end of ``as_of_date``, without reading later batches."""
    versions = _union_versions(
        employees, staged.filter(col("logical_date") <= lit(as_of_date))
    )
    return net_changes(versions, EMPLOYEE_KEY, UPDATE_COLUMNS, BATCH_ORDER).select(
        *RECORD_COLUMNS
    )


def find_company_drift(employees: DataFrame, staged: DataFrame) -> DataFrame:
    """Find employees whose latest delivered company differs from the stored, insert-only value."""
    version = struct(*BATCH_ORDER, "company_name")
    return (
        _union_versions(employees, staged)
        .groupBy(*EMPLOYEE_KEY)
        .agg(F.min(version).alias("oldest"), F.max(version).alias("newest"))
        .filter(~col("oldest.company_name").eqNullSafe(col("newest.company_name")))
        .select(
            *EMPLOYEE_KEY,
            col("oldest.company_name").alias("stored_company"),
            col("newest.company_name").alias("delivered_company"),
            "newest.logical_date",
            "newest.feed_id",
        )
    )


def find_stale_rows(
    employees: DataFrame, staged: DataFrame, idle_days: int = 7
) -> DataFrame:
    """Find employees never seen in an accepted batch, or not seen for at least ``idle_days``.

    Idle time is measured relative to the latest staged date.
    """
    latest_date = staged.select(F.max("logical_date")).scalar()
    return (
        _union_versions(employees, staged)
        .groupBy(*EMPLOYEE_KEY)
        .agg(F.max("logical_date").alias("last_seen"))
        .withColumn("idle_days", datediff(latest_date, "last_seen"))
        .filter(col("last_seen").isNull() | (col("idle_days") >= idle_days))
    )


def summarize_leave(employees: DataFrame, staged: DataFrame) -> DataFrame:
    """Aggregate headcount and leave by company after upserting all accepted batches."""
    return (
        upsert_accepted_batches(employees, get_accepted_rows(staged))
        .groupBy("company_name")
        .agg(
            count("*").alias("headcount"),
            count_if(col("outcome") == "inserted").alias("new_hires"),
            count_if(col("leave_days").isNull()).alias("unknown_leave"),
            sum_or_zero("leave_days").alias("total_leave"),
            avg("leave_days").alias("mean_leave"),
            F.max("leave_days").alias("max_leave"),
        )
    )

"""Validation of employee data deliveries (CSV files or staged batches).

Each delivery is accepted or rejected atomically: exact duplicate records are deduplicated, but a
null or conflicting key rejects the entire delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    exists,
    lit,
    posexplode,
    timestamp_micros,
    to_json,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.strict_csv import parse_csv
from millrace.functions.times import DAY_US
from millrace.operators.keys import check_batches
from millrace.operators.merge import net_changes, upsert, with_versions
from millrace.operators.reshape import with_computed_once
from millrace.session import materialize
from millrace.sources.datasets import EMPLOYEE_RECORD_SCHEMA
from millrace.sources.http import has_body_expr

EMPLOYEE_KEY = ("serial_number",)

# Columns updated when the employee already exists. The company name is never updated.
UPDATE_COLUMNS = ("employee_markme", "description", "leave_days")

RECORD_COLUMNS = (*EMPLOYEE_KEY, "company_name", *UPDATE_COLUMNS)

# Columns that identify a delivery and define the order in which deliveries are applied.
FILE_ORDER = ("fetched_at", "file_id")
BATCH_ORDER = ("logical_date", "feed_id")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each CSV ``body`` into typed ``records``, or set ``problem`` and ``bad_record_no``."""
    parsed_body = parse_csv("body", StructType.fromDDL(EMPLOYEE_RECORD_SCHEMA))
    return with_computed_once(files, "_parsed", parsed_body).select(
        *files.columns, "_parsed.*"
    )


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Apply ``parse_files``, setting ``problem`` to ``download_failed`` for failed downloads."""
    has_body = has_body_expr()
    return parse_files(downloads).withColumns(
        {
            "records": when(has_body, col("records")),
            "problem": when(has_body, col("problem")).otherwise("download_failed"),
            "bad_record_no": when(has_body, col("bad_record_no")),
        }
    )


def file_key_violation() -> Column:
    """Return a parsed file's key violation (``null_key``, ``conflict`` or null) with no shuffle."""
    records = col("records")
    keys = col("records.serial_number")
    distinct_key_count = array_size(array_distinct(keys))
    # Serialize to JSON because array_distinct hashes strings but compares structs pairwise.
    json_records = transform(records, lambda record: to_json(record))
    return (
        when(exists(keys, lambda key: key.isNull()), "null_key")
        .when(distinct_key_count == array_size(records), lit(None))
        .when(distinct_key_count < array_size(array_distinct(json_records)), "conflict")
    )


def explode_file_records(parsed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode error-free files into one row per record, with ``keep_cols`` and ``record_no``."""
    return (
        parsed_df.filter(col("problem").isNull())
        .select(*keep_cols, posexplode("records").alias("offset", "record"))
        .select(*keep_cols, (col("offset") + 1).alias("record_no"), "record.*")
    )


def get_accepted_rows(staging_df: DataFrame) -> DataFrame:
    """Return the rows of staged batches that pass key validation, including exact duplicates."""
    return check_batches(staging_df, EMPLOYEE_KEY, BATCH_ORDER).accepted


def to_change_records(
    records: DataFrame, delivered_at: Column, delivery_id: Column
) -> DataFrame:
    """Build change records with the version that all keyed table writers order deliveries by."""
    version_cols = {
        "delivered_at": delivered_at.cast("timestamp"),
        "number": delivery_id.cast("bigint"),
    }
    record_cols = [
        name for name in records.columns if name in (*RECORD_COLUMNS, "cust_id")
    ]
    return with_versions(
        records.withColumns(version_cols).select(*record_cols, *version_cols),
        list(version_cols),
    )


def to_file_change_records(records: DataFrame) -> DataFrame:
    """Convert downloaded records to change records versioned by fetch time."""
    return to_change_records(records, col("fetched_at"), col("file_id"))


def batch_changes(records: DataFrame) -> DataFrame:
    """Convert staged records to change records versioned at midnight UTC of their logical date."""
    midnight_utc = timestamp_micros(unix_date("logical_date").cast("bigint") * DAY_US)
    return to_change_records(records, midnight_utc, col("feed_id"))


def compute_net_changes(accepted_df: DataFrame) -> DataFrame:
    """Reduce accepted batches to one net change per key, equivalent to upserting them in order."""
    return materialize(
        net_changes(
            accepted_df.select(*BATCH_ORDER, *RECORD_COLUMNS),
            EMPLOYEE_KEY,
            UPDATE_COLUMNS,
            BATCH_ORDER,
        )
    )


def upsert_accepted_batches(employees: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Upsert all accepted batches into ``employees`` and add each key's ``outcome``."""
    return upsert(
        employees,
        compute_net_changes(accepted_df),
        EMPLOYEE_KEY,
        UPDATE_COLUMNS,
        "outcome",
    )

"""Schemas of the input datasets, and readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The hourly measures requested from the air quality service, in request order.
MEASURES = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "european_aqi",
    "us_aqi",
)

# The fields of an employee record, in source file order.
EMPLOYEE_RECORD_SCHEMA = (
    "serial_number bigint, company_name string, employee_markme string, description string, "
    "leave_days int"
)

ERROR_DETAIL_SCHEMA = (
    "array<struct<exc_type: string, exc_value: string, is_cause: boolean, "
    "frames: array<struct<filename: string, lineno: int, name: string>>>>"
)

SCHEMAS = {
    "order_docs": (
        "doc_id bigint, account_id bigint, created_at timestamp, received_at timestamp, "
        "payload string"
    ),
    "employees": f"{EMPLOYEE_RECORD_SCHEMA}, cust_id bigint",
    "employee_files": (
        "file_id bigint, url string, logical_date date, fetched_at timestamp, http_status int, "
        "body string"
    ),
    "employee_staging": f"feed_id bigint, logical_date date, {EMPLOYEE_RECORD_SCHEMA}",
    "aq_locations": (
        "location_id bigint, location_name string, area string, latitude double, longitude double"
    ),
    "aq_responses": (
        "response_id bigint, location_id bigint, logical_date date, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "aq_snapshots": (
        "location_id bigint, logical_date date, reading_time timestamp_ntz, "
        + ", ".join(f"{measure} double" for measure in MEASURES)
    ),
    "dags": (
        "dag_id string, source_file string, schedule string, start_date date, catchup boolean, "
        "timeout_minutes int, tags array<string>"
    ),
    "dag_tasks": (
        "dag_id string, task_id string, task_kind string, retries int, retry_delay_s int, "
        "upstream array<string>"
    ),
    "task_logs": (
        "dag_id string, run_id string, task_id string, attempt int, record_no int, ts timestamp, "
        "log_level string, event_text string, logger string, filename string, lineno int, "
        f"signal_no int, signal_name string, exit_code int, error_detail {ERROR_DETAIL_SCHEMA}, "
        "shipped_at timestamp"
    ),
    "passed_values": (
        "dag_id string, run_id string, task_id string, attempt int, value_key string, "
        "value_json string, pushed_at timestamp"
    ),
    "log_files": "file_path string, modified_at timestamp, body string",
}


def get_dataset_columns(name: str) -> list[str]:
    """Return the column names of the dataset ``name``."""
    return StructType.fromDDL(SCHEMAS[name]).fieldNames()


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the dataset ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``name`` from ``data_dir``."""
    return read_dataset(spark, dataset_path(data_dir, name), name)


def read_dataset_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` with the schema of the dataset ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files modified more than a week before the latest file seen.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, while a glob pattern can also match a single file.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")

"""Parse and ingest directories of task and parser logs in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    get_json_object,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    split,
    struct,
    when,
)

from millrace.functions.strict_json import parse_strict
from millrace.functions.times import parse_instant, utc_date
from millrace.operators.lookup import lookup_join
from millrace.operators.reshape import with_computed_once
from millrace.plans.run_logs.attempts import (
    summarize_attempts,
    is_error,
    is_warning,
    task_run_key,
)
from millrace.plans.run_logs.messages import summarize_errors
from millrace.plans.run_logs.reliability import summarize_retries
from millrace.session import materialize
from millrace.sources.datasets import ERROR_DETAIL_SCHEMA, SCHEMAS
from millrace.sources.outputs import (
    append_new_rows,
    create_empty_df,
    read_output,
    replace_output,
)
from millrace.sources.text_files import read_text_chunks

# Supported path layouts: one log per task attempt, and one daily log per parsed workflow file.
TASK_LOG_PATH_PATTERN = (
    r"\Adag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/"
    r"(?:map_index=(\d{1,9})/)?attempt=(\d{1,9})\.log\z"
)
PARSER_FOLDER = "dag_processor/"
PARSER_LOG_PATH_PATTERN = rf"(?s)\A{PARSER_FOLDER}\d{{4}}-\d\d-\d\d/[^/]+/(.+)\.log\z"

# Read every field as a string first, so a type mismatch cannot invalidate the whole line.
_LOG_FIELDS = (
    "timestamp",
    "level",
    "event",
    "logger",
    "filename",
    "lineno",
    "signal",
    "signal_name",
    "exit_code",
    "category",
    "error_detail",
)

LINE_KEY = ("file_path", "record_no")
_SOURCE_COLUMNS = ("dag_id", "run_id", "task_id", "map_index", "attempt", "source_file")
_SUMMARY_COLUMNS = ("readable", "ts", "log_level", "event_text", "logger", "exc_type")


def scan_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Read the log files under ``root`` as input for ``parse_log_files``."""
    return read_text_chunks(spark, root, ".log")


def _extract_from_path(pattern: str, group: int) -> Column:
    return nullif(regexp_extract("file_path", pattern, group), lit(""))


def parse_log_files(files: DataFrame) -> DataFrame:
    """Parse each nonempty task or parser log line into a row of path metadata and JSON fields.

    A line is ``readable`` if it is a single strict JSON object with a valid UTC timestamp;
    otherwise its fields are null. Files that match neither path layout are ignored. When ``body``
    is a chunk of a larger file, ``lines_before`` gives its line offset.
    """
    if "lines_before" not in files.columns:
        files = files.withColumn("lines_before", lit(0))
    path = col("file_path")
    all_lines = split(replace("body", lit("\r\n"), lit("\n")), "\n")
    lines = (
        files.filter(
            path.rlike(TASK_LOG_PATH_PATTERN) | path.rlike(PARSER_LOG_PATH_PATTERN)
        )
        .withColumns(
            {
                "dag_id": _extract_from_path(TASK_LOG_PATH_PATTERN, 1),
                "run_id": _extract_from_path(TASK_LOG_PATH_PATTERN, 2),
                "task_id": _extract_from_path(TASK_LOG_PATH_PATTERN, 3),
                "map_index": _extract_from_path(TASK_LOG_PATH_PATTERN, 4).cast("int"),
                "attempt": _extract_from_path(TASK_LOG_PATH_PATTERN, 5).cast("int"),
                "source_file": _extract_from_path(PARSER_LOG_PATH_PATTERN, 1),
            }
        )
        .select("*", posexplode(all_lines).alias("offset", "line"))
        .filter(col("line") != "")
    )
    fields_ddl = ", ".join(f"{name}: string" for name in _LOG_FIELDS)
    lines = with_computed_once(
        lines, "members", parse_strict("line", f"struct<{fields_ddl}>")
    )
    lines = with_computed_once(lines, "ts", parse_instant(col("members.timestamp")))
    is_readable = col("ts").isNotNull()
    fields = when(is_readable, col("members"))
    return lines.select(
        "file_path",
        (col("lines_before") + col("offset") + 1).cast("int").alias("record_no"),
        *_SOURCE_COLUMNS,
        is_readable.alias("readable"),
        "ts",
        fields["level"].alias("log_level"),
        fields["event"].alias("event_text"),
        fields["logger"].alias("logger"),
        get_json_object(fields["error_detail"], "$[0].exc_type").alias("exc_type"),
        fields["filename"].alias("filename"),
        fields["lineno"].try_cast("int").alias("lineno"),
        fields["signal"].try_cast("int").alias("signal_no"),
        fields["signal_name"].alias("signal_name"),
        fields["exit_code"].try_cast("int").alias("exit_code"),
        fields["category"].alias("category"),
        from_json(fields["error_detail"], ERROR_DETAIL_SCHEMA).alias("error_detail"),
        when(~is_readable, col("line")).alias("unreadable_text"),
    )


def _get_readable_records(lines: DataFrame) -> DataFrame:
    records = lines.filter("readable").drop("readable", "unreadable_text")
    return records.withColumn("log_date", utc_date("ts"))


def ingest_logs(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse and store log lines, and return a summary row for each line.

    Readable lines are written with all fields to ``<output_dir>/records``, partitioned by date.
    Malformed lines go to ``<output_dir>/quarantine`` with their raw text. Ingestion is idempotent:
    lines already stored are skipped, so files can be reprocessed as they grow.
    """
    lines = materialize(parse_log_files(files))
    malformed = lines.filter(~col("readable")).select(*LINE_KEY, "unreadable_text")
    append_new_rows(
        _get_readable_records(lines),
        f"{output_dir}/records",
        LINE_KEY,
        partition="log_date",
    )
    append_new_rows(malformed, f"{output_dir}/quarantine", LINE_KEY)
    return lines.select(*LINE_KEY, *_SOURCE_COLUMNS, *_SUMMARY_COLUMNS)


def write_log_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write reports on all records stored by ``ingest_logs``, and return the attempt summaries.

    Overwrites ``attempts``, ``retries`` and ``errors`` in ``output_dir``. Mapped task instances are
    reported separately, each attempt includes the ``outcome`` of its task run, and the error report
    includes parser errors.
    """
    schema = _get_readable_records(
        parse_log_files(create_empty_df(spark, SCHEMAS["log_files"]))
    ).schema
    records = read_output(spark, f"{output_dir}/records", schema)
    task_records = records.dropna(subset="attempt")
    replace_output(summarize_errors(records), f"{output_dir}/errors")
    retries = replace_output(summarize_retries(task_records), f"{output_dir}/retries")
    # Wrap the join key in a struct so that null map_index values compare equal.
    task_run = struct(*task_run_key(records)).alias("task_run")
    attempts = summarize_attempts(task_records).select("*", task_run)
    attempts = lookup_join(
        attempts, retries.select(task_run, "outcome"), ["task_run"], stored=True
    )
    return replace_output(attempts.drop("task_run"), f"{output_dir}/attempts")


def summarize_import_health(files: DataFrame) -> DataFrame:
    """Summarize import error counts, timestamps and the latest exception per workflow file."""
    error_time = when(is_error(), col("ts"))
    error = when(is_error(), struct("ts", *LINE_KEY, "exc_type"))
    return (
        parse_log_files(files.filter(col("file_path").startswith(PARSER_FOLDER)))
        .filter("readable")
        .groupBy("source_file")
        .agg(
            count("*").alias("records"),
            count_if(is_warning()).alias("warnings"),
            count_if(is_error()).alias("errors"),
            F.max("ts").alias("last_seen"),
            F.min(error_time).alias("first_error_at"),
            F.max(error_time).alias("last_error_at"),
            F.max(error)["exc_type"].alias("last_exc_type"),
        )
    )

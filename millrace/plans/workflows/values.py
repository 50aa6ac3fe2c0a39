"""Values passed between tasks in the same run. The latest attempt takes precedence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit

from millrace.functions.strict_json import listed_strings, parse_typed_members
from millrace.operators.lookup import lookup_join
from millrace.operators.ranking import latest_per_group
from millrace.operators.reshape import unpack_outputs, with_computed_once
from millrace.plans.run_logs.attempts import (
    ATTEMPT_KEY,
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
)
from millrace.plans.workflows.dependencies import task_edges

# The key under which a task's return value is stored.
RETURN_KEY = "return_value"

OUTPUT_FIELDS = (
    ("total_order_value", "double"),
    ("row_count", "bigint"),
    ("output_path", "string"),
)


def get_latest_values(values_df: DataFrame, key: str) -> DataFrame:
    """Return each task run's value for ``key``, from the latest attempt that stored one."""
    filtered_df = values_df.filter(col("value_key") == key).select(
        *ATTEMPT_KEY, "value_json"
    )
    return latest_per_group(filtered_df, TASK_RUN_KEY, ["attempt"])


def attach_value(
    df: DataFrame, values_df: DataFrame, producer_id: str, key: str
) -> DataFrame:
    """Add the value that task ``producer_id`` stored under ``key`` in each row's run, or null."""
    producer_df = get_latest_values(
        values_df.filter(col("task_id") == producer_id), key
    ).select(*RUN_KEY, col("attempt").alias("producer_attempt"), "value_json")
    return lookup_join(df, producer_df, RUN_KEY)


def extract_returned_fields(
    values_df: DataFrame, fields: Sequence[tuple[str, str]] = OUTPUT_FIELDS
) -> DataFrame:
    """Extract ``(name, type)`` fields as columns for each task run that returned a JSON object."""
    parsed_df = with_computed_once(
        get_latest_values(values_df, RETURN_KEY),
        "record",
        parse_typed_members("value_json", fields),
    )
    records_df = parsed_df.select(*TASK_RUN_KEY, "record").filter(
        col("record").isNotNull()
    )
    return unpack_outputs(records_df, "record", [name for name, _ in fields])


def audit_branch_decisions(
    values_df: DataFrame, tasks_df: DataFrame, logs_df: DataFrame
) -> DataFrame:
    """For each branch decision, report whether each child task was chosen and whether it ran."""
    branch_tasks_df = tasks_df.filter(col("task_kind") == "branch").select(*TASK_KEY)
    branch_values_df = lookup_join(
        values_df, branch_tasks_df, TASK_KEY, "semi", stored=True
    )
    decisions_df = get_latest_values(branch_values_df, RETURN_KEY).select(
        *RUN_KEY,
        col("task_id").alias("parent"),
        listed_strings("value_json").alias("named"),
    )
    executed_df = logs_df.select(*TASK_RUN_KEY).distinct().withColumn("ran", lit(True))
    downstream_df = lookup_join(
        decisions_df, task_edges(tasks_df), ["dag_id", "parent"], "inner"
    )
    return downstream_df.join(executed_df, list(TASK_RUN_KEY), "left").select(
        *RUN_KEY,
        col("parent").alias("branch_task_id"),
        "task_id",
        array_contains("named", col("task_id")).alias("chosen"),
        col("ran").isNotNull().alias("ran"),
    )

"""Route each row to exactly one branch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from millrace.session import MAX_FILE_WRITERS_SETTING, session_settings

# After this many branches, a task sorts its remaining rows instead of opening more files.
_MAX_OPEN_FILES = 64


def route_rows(
    df: DataFrame, rules: Sequence[tuple[Column, str]], default: str
) -> DataFrame:
    """Add ``branch`` from the first matching ``(condition, branch)`` rule, or ``default``.

    A null condition is treated as false.
    """
    cases = [when(condition, branch) for condition, branch in rules]
    return df.withColumn("branch", coalesce(*cases, lit(default)))


def write_branches(routed_df: DataFrame, path: str) -> DataFrame:
    """Write each branch to its own ``branch=<name>`` partition under a new ``path``, in one pass.

    Each task keeps one file open per branch, which avoids buffering and sorting rows by branch.
    Returns the written data, read back from ``path``.
    """
    spark = routed_df.sparkSession
    with session_settings(spark, {MAX_FILE_WRITERS_SETTING: str(_MAX_OPEN_FILES)}):
        routed_df.write.partitionBy("branch").parquet(path)
    return spark.read.schema(routed_df.schema).parquet(path)

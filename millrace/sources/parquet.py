"""Read Parquet data written by other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit

from millrace.functions.columns import as_column
from millrace.functions.times import clock_time, floor_to


def _from_nanoseconds(col_name: str) -> Column:
    return clock_time(
        call_function("div", floor_to(as_column(col_name), 1000), lit(1000))
    )


def scan_parquet(
    spark: SparkSession, uri: str, nanosecond_cols: Sequence[str] = ()
) -> DataFrame:
    """Read all columns of the Parquet data at a path or object store URI.

    A session from ``build_session`` reads pandas nanosecond timestamps as integers. List those
    columns in ``nanosecond_cols`` to convert them to ``timestamp_ntz``.
    """
    df = spark.read.parquet(str(uri))
    cols_to_convert = [
        name
        for name, dtype in df.dtypes
        if name in nanosecond_cols and dtype == "bigint"
    ]
    return df.withColumns({name: _from_nanoseconds(name) for name in cols_to_convert})

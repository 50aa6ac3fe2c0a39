"""Manage named tables in the session catalog.

Tables are external and each new definition gets its own directory, so replacing a table never
deletes files that a running query is still reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.folders import Folder


def _new_location(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/{uuid.uuid4().hex}"


def ensure_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> DataFrame:
    """Create the table if it does not exist, preserving any rows in it or at ``location``."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    # The catalog would resolve a relative location against the warehouse directory.
    location_uri = Folder(spark, location).create().uri()
    return spark.catalog.createTable(name, location_uri, "parquet", schema)


def _recreate_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> DataFrame:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    return ensure_table(spark, name, schema, location)


def reset_staging(
    spark: SparkSession, name: str, schema: StructType, base_dir: str
) -> DataFrame:
    """Drop the table and recreate it empty under ``base_dir``."""
    return _recreate_table(spark, name, schema, _new_location(base_dir))


def replace_table(df: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Create or replace the table with the rows and schema of ``df``, and return it.

    The catalog is updated only after the write succeeds, so a failed write keeps the old table.
    """
    location = _new_location(base_dir)
    df.write.parquet(location)
    return _recreate_table(df.sparkSession, name, df.schema, location)

"""Write job output as plain Parquet or text directories that any reader can open.

New output is written to a hidden staging directory and then renamed into place, so a failed run
leaves the previous output readable and a job can read the data it overwrites. Nothing is deleted:
replaced output is archived under ``_replaced``, which readers skip. Concurrent writes to the same
directory are not supported.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from millrace.functions.columns import as_column, quote_identifiers
from millrace.sources.folders import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet output at ``path``, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(str(path))
        .select(*quote_identifiers(schema.names))
    )


def _restore_or_drop_backup(parent_dir: Folder, name: str) -> None:
    """Restore any backup of ``name`` if ``name`` is missing; otherwise archive the backup."""
    if parent_dir.exists(f".{name}.old"):
        archive_path = f"_replaced/{uuid.uuid4().hex}/{name}"
        parent_dir.move(
            f".{name}.old", archive_path if parent_dir.exists(name) else name
        )


def _promote_staging_dir(
    parent_dir: Folder, staging_dir: str, name: str, subdir: str = ""
) -> None:
    """Replace the directory ``name`` with ``staging_dir``, nested as ``subdir`` if given."""
    if subdir:
        parent_dir.move(staging_dir, f"{staging_dir}.outer/{subdir}")
        staging_dir += ".outer"
    _restore_or_drop_backup(parent_dir, name)
    try:
        if parent_dir.exists(name):
            parent_dir.move(name, f".{name}.old")
        parent_dir.move(staging_dir, name)
    finally:
        _restore_or_drop_backup(parent_dir, name)


def restore_partitions(spark: SparkSession, path: str) -> None:
    """Restore partitions from the backups left by a run that was killed while replacing them."""
    table_dir = Folder(spark, path)
    for backup_name in table_dir.names(".*.old"):
        _restore_or_drop_backup(table_dir, backup_name[1:].removesuffix(".old"))


def replace_output(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the directory ``path`` with ``df`` and return the data read back from it."""
    spark = df.sparkSession
    output_uri = Folder(spark, path).uri()
    parent_uri, name = posixpath.split(output_uri)
    parent_dir = Folder(spark, parent_uri)
    with parent_dir.draft() as staging_dir:
        df.write.format(file_format).save(f"{parent_uri}/{staging_dir}")
        _promote_staging_dir(parent_dir, staging_dir, name)
    return spark.read.schema(df.schema).format(file_format).load(output_uri)


def _write_partitions(
    df: DataFrame, table_dir: Folder, staging_dir: str, partition_col: str
) -> set[str]:
    df.write.partitionBy(partition_col).parquet(f"{table_dir.path}/{staging_dir}")
    return set(table_dir.names(f"{staging_dir}/{partition_col}=*"))


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    values_to_clear: Iterable,
    subdir_name_fn: Callable[[str], str],
) -> None:
    """Overwrite the partitions present in ``df`` and truncate any others in ``values_to_clear``.

    Each partition's files go in a subdirectory whose name ``subdir_name_fn`` derives from the
    string form of the partition value.
    """
    table_dir = Folder(df.sparkSession, path)
    to_clear = {
        f"{partition_col}={_NULL_PARTITION if value is None else value}"
        for value in values_to_clear
    }
    with table_dir.draft() as staging_dir:
        # Rebalance so small partitions become one file each and large ones are split across tasks.
        written = _write_partitions(
            df.hint("rebalance", partition_col), table_dir, staging_dir, partition_col
        )
        for name in to_clear - written:
            df.drop(partition_col).limit(0).write.parquet(
                f"{table_dir.path}/{staging_dir}/{name}"
            )
        for name in sorted(to_clear | written):
            _promote_staging_dir(
                table_dir,
                f"{staging_dir}/{name}",
                name,
                subdir_name_fn(name.partition("=")[2]),
            )


def append_once(df: DataFrame, path: str, partition_col: str, delivery_id: str) -> None:
    """Idempotently append ``df``, writing a subdirectory named ``delivery_id`` in each partition.

    Partitions that already have that subdirectory are skipped, so a retry completes a partial write.
    """
    table_dir = Folder(df.sparkSession, path)
    with table_dir.draft() as staging_dir:
        for name in sorted(
            _write_partitions(df, table_dir, staging_dir, partition_col)
        ):
            if not table_dir.exists(f"{name}/{delivery_id}"):
                table_dir.move(f"{staging_dir}/{name}", f"{name}/{delivery_id}")


def append_new_rows(
    df: DataFrame, path: str, keys: Sequence[str] = (), partition: str | None = None
) -> None:
    """Append the rows whose ``keys`` (all columns by default) are not already in the output.

    A rerun therefore adds only the missing rows. If a low-cardinality ``partition`` column is
    given, only the partitions present in ``df`` are scanned.
    """
    spark = df.sparkSession
    if Folder(spark, path).exists():
        existing_df = read_output(spark, path, df.schema)
        if partition:
            partition_values = [
                row[0] for row in df.select(partition).distinct().collect()
            ]
            existing_df = existing_df.filter(
                as_column(partition).isin(partition_values)
            )
        # Wrap the join key in a struct for null-safe equality.
        join_key = struct(*quote_identifiers(keys or df.columns))
        df = df.join(
            existing_df.select(join_key.alias("_stored")),
            join_key == col("_stored"),
            "anti",
        )
    df.write.parquet(str(path), mode="append", partitionBy=partition)

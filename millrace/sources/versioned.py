"""Versioned storage with atomic commits, used for keyed tables and streaming state.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist. Instead,
each write goes to a new directory, after which a small commit file lists the directories that make
up the table. A failed run leaves the last version readable, and a job can read the table it is
overwriting. Nothing is ever deleted. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sized
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from millrace.functions.columns import as_column
from millrace.sources.folders import Folder
from millrace.sources.outputs import create_empty_df

# An append compacts any partition that already spans this many directories.
MAX_FOLDERS = 50

# Up to this many partitions, writing one file per partition per task is cheaper than a shuffle.
_FEW_PARTITIONS = 4

_KEY_COLUMN = "partition_key"
_NULL_KEY = "none"
_UNPARTITIONED = "all"

# Partitions are identified by their value or its string form.
Partitions = Iterable[dt.date | int | str | None]


class BatchId(NamedTuple):
    """Identifier for a micro-batch of a streaming query."""

    query: str
    number: int


def _keys(partitions: Partitions) -> set[str]:
    return {_NULL_KEY if value is None else str(value) for value in partitions}


def _commit_name(version: int) -> str:
    return f"commits/{version:010d}.json"


class VersionedTable:
    """A versioned Parquet table stored at ``path``.

    ``partition`` is a date or integer expression with at most a few thousand distinct values.
    Individual partitions can be read and overwritten without touching the rest of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: Column | str | None = None
    ):
        self.spark = spark
        self._key = None
        if partition is not None:
            self._key = coalesce(as_column(partition).cast("string"), lit(_NULL_KEY))
        self._folder = Folder(spark, path)
        self._known = {"version": 0, "folders": {}, "batches": {}}

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._last_commit()["version"]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def last_batch(self, query_id: str) -> int:
        """Return the last committed batch number for ``query_id``, or -1 if there is none."""
        return self._last_commit()["batches"].get(query_id, -1)

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether this micro-batch or a later one has already been committed."""
        return batch is not None and self.last_batch(batch.query) >= batch.number

    def partitions(self) -> list[str]:
        """Return the keys of the non-empty partitions."""
        return sorted(self._last_commit()["folders"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition keys of the rows in ``df``."""
        return [row[0] for row in df.select(self._key).distinct().collect()]

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for external readers."""
        return self._paths(self._last_commit(), None)

    def unused_folders(self) -> list[str]:
        """List directories of old versions and failed writes, safe to delete if no job is running."""
        partition_dirs = self._last_commit()["folders"].values()
        referenced = {name.split("/")[1] for names in partition_dirs for name in names}
        unreferenced = [
            name for name in self._folder.names("data/*") if name not in referenced
        ]
        return [f"{self._folder.path}/data/{name}" for name in unreferenced]

    def read(
        self, partitions: Partitions | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table, or of ``partitions``. Later writes do not affect it.

        If the table does not exist, return an empty DataFrame with the schema of ``like``, or
        raise ``FileNotFoundError`` if ``like`` is not given.
        """
        commit = self._last_commit()
        if not commit["version"]:
            if like is None:
                raise FileNotFoundError(f"no table at {self._folder.path}")
            return like.limit(0)
        schema = StructType.fromJson(commit["schema"])
        paths = self._paths(commit, partitions)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        batch: BatchId | None = None,
    ) -> VersionedTable:
        """Overwrite the whole table, or only ``partitions``, clearing any with no rows in ``df``.

        An already applied ``batch`` is skipped.
        """
        if self.has_applied(batch):
            return self
        last_commit = self._last_commit()
        if partitions is None:
            return self._commit(last_commit, df, self._write(df), batch)
        self._require_same_layout(last_commit, df)
        target_keys = _keys(partitions)
        written_dirs = self._write(df, target_keys)
        if unexpected_keys := written_dirs.keys() - target_keys:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected_keys)}"
            )
        unchanged_dirs = {
            key: names
            for key, names in last_commit["folders"].items()
            if key not in target_keys
        }
        return self._commit(last_commit, df, unchanged_dirs | written_dirs, batch)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> VersionedTable:
        """Append ``df`` to the table. An already applied ``batch`` is skipped.

        Any partition that has reached ``MAX_FOLDERS`` directories is compacted in the same write.
        """
        if self.has_applied(batch):
            return self
        last_commit = self._last_commit()
        self._require_same_layout(last_commit, df)
        partition_dirs = {
            key: names
            for key, names in last_commit["folders"].items()
            if len(names) < MAX_FOLDERS
        }
        if keys_to_compact := last_commit["folders"].keys() - partition_dirs.keys():
            df = df.union(self.read(None if self._key is None else keys_to_compact))
        for key, names in self._write(df).items():
            partition_dirs[key] = partition_dirs.get(key, []) + names
        return self._commit(last_commit, df, partition_dirs, batch)

    def _last_commit(self) -> dict:
        """Find the latest commit by exponential search; contiguous versions need no listing."""
        version, step = self._known["version"], 1
        while step:
            if self._folder.exists(_commit_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version != self._known["version"]:
            self._known = json.loads(self._folder.read_text(_commit_name(version)))
        return self._known

    def _paths(self, commit: dict, partitions: Partitions | None) -> list[str]:
        keys = commit["folders"].keys()
        if partitions is not None:
            if _UNPARTITIONED in keys:
                raise ValueError(f"{self._folder.path} is not partitioned")
            keys &= _keys(partitions)
        root = self._folder.path
        return [
            f"{root}/{name}" for key in sorted(keys) for name in commit["folders"][key]
        ]

    def _require_same_layout(self, last_commit: dict, df: DataFrame) -> None:
        if not last_commit["version"]:
            return
        expected_schema = StructType.fromJson(last_commit["schema"]).simpleString()
        if expected_schema != df.schema.simpleString():
            raise ValueError(
                f"expected rows of {expected_schema}, not {df.schema.simpleString()}"
            )
        if last_commit["folders"] and (_UNPARTITIONED in last_commit["folders"]) != (
            self._key is None
        ):
            raise ValueError(
                f"open {self._folder.path} with the partition it was written with"
            )

    def _write(
        self, df: DataFrame, target_keys: Sized | None = None
    ) -> dict[str, list[str]]:
        data_dir = f"data/{uuid.uuid4().hex}"
        target_path = f"{self._folder.path}/{data_dir}"
        if self._key is None:
            df.write.parquet(target_path)
            return {_UNPARTITIONED: [data_dir]}
        keyed_df = df.withColumn(_KEY_COLUMN, self._key)
        if target_keys is None or len(target_keys) > _FEW_PARTITIONS:
            # Rebalance so small partitions become one file each and large ones are split across tasks.
            keyed_df = keyed_df.hint("rebalance", _KEY_COLUMN)
        keyed_df.write.partitionBy(_KEY_COLUMN).parquet(target_path)
        return {
            partition_dir.partition("=")[2]: [f"{data_dir}/{partition_dir}"]
            for partition_dir in self._folder.names(f"{data_dir}/{_KEY_COLUMN}=*")
        }

    def _commit(
        self,
        last_commit: dict,
        df: DataFrame,
        partition_dirs: dict[str, list[str]],
        batch: BatchId | None,
    ) -> VersionedTable:
        version = last_commit["version"] + 1
        commit = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "folders": partition_dirs,
            "batches": last_commit["batches"]
            | ({batch.query: batch.number} if batch else {}),
        }
        self._folder.create_text(_commit_name(version), json.dumps(commit))
        return self

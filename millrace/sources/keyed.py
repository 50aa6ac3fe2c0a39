"""Keyed tables that accept out-of-order upserts from any job, rewriting only affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct

from millrace.functions.columns import quote_identifiers
from millrace.operators.merge import VERSION_COLUMNS, fold_versions
from millrace.session import materialize
from millrace.sources.folders import Folder
from millrace.sources.versioned import BatchId, VersionedTable

# Config key for the number of partitions in a new table. Allow about one per gigabyte.
NUM_PARTITIONS_CONF = "spark.millrace.table.parts"
_DEFAULT_NUM_PARTITIONS = "16"


class KeyedTable:
    """A table with one row per ``keys``, partitioned by the key-derived integer ``bucket_expr``.

    Each row tracks the earliest and latest version seen for its key. ``update_cols`` come from the
    latest version, ``sum_cols`` are summed, and all other columns come from the earliest. A
    late-arriving older change therefore never overwrites a newer one, whichever job writes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        update_cols: Sequence[str],
        bucket_expr: Column,
        sum_cols: Sequence[str] = (),
    ) -> None:
        folder = Folder(spark, path)
        if not folder.exists("parts"):
            folder.create_text(
                "parts", spark.conf.get(NUM_PARTITIONS_CONF, _DEFAULT_NUM_PARTITIONS)
            )
        partition_expr = pmod(bucket_expr, lit(int(folder.read_text("parts"))))
        self.spark = spark
        self.versions = VersionedTable(spark, path, partition_expr)
        self.keys = list(keys)
        self._update = update_cols
        self._add_up = sum_cols

    def read(self) -> DataFrame:
        """Return the current snapshot without version columns. Later merges do not affect it."""
        return self.versions.read().drop(*VERSION_COLUMNS)

    def merge(self, changes_df: DataFrame, batch: BatchId | None = None) -> KeyedTable:
        """Upsert ``changes_df``, built by ``with_versions``, rewriting only affected partitions.

        Missing columns are null in inserted rows. An already applied ``batch`` is skipped.
        """
        if not self.versions.exists():
            self.versions.overwrite(self._fold(changes_df), batch=batch)
        elif not self.versions.has_applied(batch):
            changes_df = materialize(self._fold(changes_df))
            partitions = self.versions.partitions_of(changes_df)
            existing_df = self.versions.read(partitions)
            # Wrap the join key in a struct for null-safe equality.
            join_key = struct(*quote_identifiers(self.keys))
            changed_keys_df = changes_df.select(join_key.alias("_changed"))
            condition = join_key == col("_changed")
            # With few changed keys these are broadcast joins, and only those keys are aggregated.
            matched_df, unchanged_df = (
                existing_df.join(changed_keys_df, condition, how)
                for how in ("semi", "anti")
            )
            upserted_df = self._fold(
                matched_df.unionByName(changes_df, allowMissingColumns=True)
            )
            merged_df = unchanged_df.unionByName(upserted_df).select(
                *quote_identifiers(existing_df.columns)
            )
            self.versions.overwrite(merged_df, partitions, batch)
        return self

    def _fold(self, df: DataFrame) -> DataFrame:
        return fold_versions(df, self.keys, self._update, self._add_up)

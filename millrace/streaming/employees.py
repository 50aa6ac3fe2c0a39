"""Incrementally upsert deliveries into the keyed employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from millrace.plans.employees.deliveries import (
    BATCH_ORDER,
    FILE_ORDER,
    batch_changes,
    to_file_change_records,
    file_key_violation,
    explode_file_records,
    parse_downloads,
)
from millrace.session import materialize
from millrace.sources.keyed import KeyedTable
from millrace.sources.outputs import append_new_rows
from millrace.sources.versioned import BatchId
from millrace.streaming.incremental import incremental_upsert, process_available


def apply_downloads(downloads: DataFrame, table: KeyedTable, folder: str) -> DataFrame:
    """Upsert new CSV downloads into ``table``, with one commit per micro-batch.

    Downloads are applied in fetch order, regardless of arrival order. Rejected downloads are
    written to ``<folder>/quarantine`` with their rejection reason and body.
    """
    is_rejected = col("problem").isNotNull()
    validated_df = (
        parse_downloads(downloads)
        .withColumn("problem", coalesce("problem", file_key_violation()))
        .withColumn("body", when(is_rejected, col("body")))
    )

    def process_batch(files_df: DataFrame, batch: BatchId) -> None:
        files_df = materialize(files_df)
        append_new_rows(
            files_df.filter(is_rejected).drop("records"),
            f"{folder}/quarantine",
            FILE_ORDER,
        )
        table.merge(
            to_file_change_records(explode_file_records(files_df, FILE_ORDER)), batch
        )

    process_available(validated_df, folder, process_batch)
    return table.read()


def apply_batches_in_any_order(
    staged: DataFrame, table: KeyedTable, folder: str
) -> DataFrame:
    """Upsert new staged batches into ``table`` as if they had arrived in date order."""
    return incremental_upsert(staged, table, BATCH_ORDER, batch_changes, folder)

"""Shared helpers for incremental streaming jobs.

Source rows can arrive days late or be redelivered at any time, and none may be dropped. That rules
out watermarks, and without one Spark's state store would grow without bound. State is therefore
kept in date-partitioned tables, and a micro-batch reads and rewrites only the affected partitions.
Each table records its last committed micro-batch, so replays after a failure are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, unix_date

from millrace.operators.keys import check_batches
from millrace.operators.steps import Step
from millrace.session import materialize, temporary_intermediates
from millrace.sources.keyed import KeyedTable
from millrace.sources.outputs import append_new_rows, create_empty_df
from millrace.sources.versioned import BatchId, VersionedTable

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_DAYS_IN_TEN_YEARS = 3653


def date_partition(day: Column | str) -> Column:
    """Return a date's partition key. Keys wrap every ten years to bound the partition count."""
    return pmod(unix_date(day), lit(_DAYS_IN_TEN_YEARS))


def process_available(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, BatchId], None],
) -> None:
    """Run ``process_batch`` on all data that has arrived since the last run, then stop.

    Progress is checkpointed in ``<folder>/checkpoint``.
    """

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        # A new checkpoint restarts batch numbering but also gets a new query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        with temporary_intermediates(batch_df.sparkSession):
            process_batch(batch_df, BatchId(query_id, batch_number))

    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def process_and_read_result(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, BatchId | None], None],
    result_table: VersionedTable,
) -> DataFrame:
    """Run ``process_available`` and read ``result_table``, initializing it if no data has arrived."""
    process_available(stream_df, folder, process_batch)
    if not result_table.exists():
        process_batch(create_empty_df(stream_df.sparkSession, stream_df.schema), None)
    return result_table.read()


@contextmanager
def first_arrivals(
    rows: DataFrame,
    identity: Sequence[str],
    day: str,
    folder: str,
    batch: BatchId | None,
) -> Iterator[DataFrame]:
    """Deduplicate across micro-batches, yielding the distinct rows with an unseen ``identity`` key.

    Duplicates must agree on the date column ``day``, because only the batch's own date partitions
    of ``<folder>/seen`` are scanned. Keys are recorded there only when the ``with`` block succeeds,
    so a replay after a failure yields the same rows again.
    """
    seen_table = VersionedTable(
        rows.sparkSession, f"{folder}/seen", date_partition(day)
    )
    new_df = materialize(rows.distinct())
    if seen_table.exists():
        seen_df = seen_table.read(seen_table.partitions_of(new_df))
        new_df = materialize(new_df.join(seen_df, list(identity), "anti"))
    yield new_df
    seen_table.append(new_df.select(*identity, day), batch)


def merge_into(
    table: VersionedTable,
    updates_df: DataFrame,
    combine_fn: Step,
    batch: BatchId | None,
) -> list[str]:
    """Merge ``updates_df`` into the affected partitions of ``table`` and return their keys.

    ``combine_fn`` reduces rows to one per key and must accept its own output as input.
    """
    if not table.exists():
        return table.overwrite(combine_fn(updates_df), batch=batch).partitions()
    updates_df = materialize(combine_fn(updates_df))
    affected_partitions = table.partitions_of(updates_df)
    table.overwrite(
        combine_fn(table.read(affected_partitions).unionByName(updates_df)),
        affected_partitions,
        batch,
    )
    return affected_partitions


def refresh_derived_table(
    stream_df: DataFrame,
    folder: str,
    state_table: VersionedTable,
    combine_fn: Step,
    result_table: VersionedTable,
    derive_fn: Step,
) -> DataFrame:
    """Merge new rows into ``state_table`` and recompute the same partitions of ``result_table``.

    ``combine_fn`` must be insensitive to duplicate rows, as no separate deduplication state is kept.
    """

    def process_batch(batch_df: DataFrame, batch: BatchId | None) -> None:
        affected_partitions = merge_into(state_table, batch_df, combine_fn, batch)
        result_table.overwrite(
            derive_fn(state_table.read(affected_partitions)), affected_partitions, batch
        )

    return process_and_read_result(stream_df, folder, process_batch, result_table)


def incremental_upsert(
    stream_df: DataFrame,
    table: KeyedTable,
    delivery_cols: Sequence[str],
    to_changes_fn: Step,
    folder: str,
) -> DataFrame:
    """Upsert new deliveries into ``table``, in the version order assigned by ``to_changes_fn``.

    ``delivery_cols`` identify a set of rows that arrives complete in a single file. Deliveries
    with a null or conflicting key are written to ``<folder>/quarantine``.
    """

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        accepted_df, rejected_df = check_batches(batch_df, table.keys, delivery_cols)
        append_new_rows(rejected_df, f"{folder}/quarantine")
        table.merge(to_changes_fn(accepted_df), batch)

    process_available(stream_df, folder, process_batch)
    return table.read()

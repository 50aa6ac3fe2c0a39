"""Incrementally maintain daily order totals per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millrace.functions.times import utc_date
from millrace.operators.totals import sum_or_zero
from millrace.plans.orders.documents import (
    MONEY_TYPE,
    validate_documents,
    exact_value,
    is_valid,
    rejected_payload,
)
from millrace.sources.outputs import append_new_rows
from millrace.sources.versioned import BatchId, VersionedTable
from millrace.streaming.incremental import (
    date_partition,
    first_arrivals,
    process_and_read_result,
    merge_into,
)


def _add_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("account_id", "order_date").agg(
        F.sum("documents").alias("documents"),
        F.sum("rejected").alias("rejected"),
        sum_or_zero("total_order_value").cast(MONEY_TYPE).alias("total_order_value"),
    )


def update_daily_totals(documents: DataFrame, folder: str) -> DataFrame:
    """Aggregate new documents into ``<folder>/totals``, deduplicating by ``doc_id``.

    Invalid documents are counted as rejected and written to ``<folder>/quarantine``.
    """
    spark = documents.sparkSession
    totals_table = VersionedTable(
        spark, f"{folder}/totals", date_partition("order_date")
    )
    orders_df = validate_documents(documents).select(
        "doc_id",
        "account_id",
        utc_date("created_at").alias("order_date"),
        exact_value().alias("total_order_value"),
        "problem",
        rejected_payload().alias("payload"),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId | None) -> None:
        with first_arrivals(
            batch_df, ["doc_id"], "order_date", folder, batch_id
        ) as deduplicated_df:
            invalid_df = deduplicated_df.filter(~is_valid()).select(
                "doc_id", "problem", "payload"
            )
            append_new_rows(invalid_df, f"{folder}/quarantine", ["doc_id"])
            count_columns = {"documents": lit(1), "rejected": (~is_valid()).cast("int")}
            merge_into(
                totals_table,
                deduplicated_df.withColumns(count_columns),
                _add_up,
                batch_id,
            )

    return process_and_read_result(orders_df, folder, process_batch, totals_table)

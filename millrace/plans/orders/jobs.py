"""Order jobs that write their results to an output directory. Each is safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc, xxhash64

from millrace.functions.formats import format_amount
from millrace.functions.strict_json import parse_json_map
from millrace.functions.times import utc_date
from millrace.operators.merge import LAST_VERSION, with_versions
from millrace.operators.reshape import map_to_rows
from millrace.operators.totals import sum_or_zero
from millrace.plans.orders import reports
from millrace.plans.orders.documents import (
    REPORT_LABEL,
    compute_document_totals,
    explode_order_lines,
)
from millrace.session import materialize
from millrace.sources.keyed import KeyedTable
from millrace.sources.outputs import append_new_rows, read_output
from millrace.sources.reports import write_report
from millrace.sources.versioned import BatchId, VersionedTable

_ORDER_KEY = ("account_id", "order_id")


def report_document_totals(documents: DataFrame, output_dir: str) -> DataFrame:
    """Compute and return the total of each document.

    The report lines overwrite ``<output_dir>/report``. Invalid documents are appended to
    ``<output_dir>/quarantine`` with their rejection reason.
    """
    totals = materialize(compute_document_totals(documents))
    invalid_docs = totals.filter(~col("valid")).select("doc_id", "problem", "payload")
    append_new_rows(invalid_docs, f"{output_dir}/quarantine", ["doc_id"])
    write_report(totals, "report_line", f"{output_dir}/report")
    return totals.drop("problem", "payload")


def report_grand_total(documents: DataFrame, output_dir: str) -> DataFrame:
    """Compute the exact grand total and overwrite ``<output_dir>/report`` with its report line."""
    total = materialize(reports.compute_grand_total(documents))
    write_report(total, "report_line", f"{output_dir}/report")
    return total


def report_strict_total(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/report`` with the total of a ``value`` column of JSON order objects.

    Nothing is quarantined: the job fails if any payload is not a JSON object of numbers.
    """
    orders = payloads.select(parse_json_map("value").alias("orders"))
    report_line = format_amount(sum_or_zero("amount"), REPORT_LABEL).alias(
        "report_line"
    )
    report = materialize(
        map_to_rows(orders, "orders", "order_id", "amount").agg(report_line)
    )
    write_report(report, "report_line", f"{output_dir}/report")
    return report


def merge_current_amounts(documents: DataFrame, output_dir: str) -> DataFrame:
    """Upsert documents into ``<output_dir>/orders``, keeping each order's first and latest amount.

    Each document's order lines are appended once to ``<output_dir>/statements``, partitioned by
    creation week. Deduplication reads only the partitions that ``documents`` falls in. Unprocessed
    lines are then merged into the keyed table, so a repeated or interrupted merge neither
    double-counts nor reprocesses history.
    """
    spark = documents.sparkSession
    ledger = VersionedTable(
        spark, f"{output_dir}/statements", trunc(utc_date("created_at"), "week")
    )
    if ledger.exists():
        existing_doc_ids = (
            ledger.read(ledger.partitions_of(documents)).select("doc_id").distinct()
        )
        documents = documents.join(existing_doc_ids, "doc_id", "anti")
    batch_id = BatchId("statements", ledger.version() + 1)
    new_lines = explode_order_lines(documents).dropna(subset="order_id")
    ledger.append(new_lines.withColumn("merge_no", lit(batch_id.number)))

    key_hash = xxhash64(*_ORDER_KEY)
    orders = KeyedTable(
        spark, f"{output_dir}/orders", _ORDER_KEY, ["amount"], key_hash, ["versions"]
    )
    pending_lines = ledger.read().filter(
        col("merge_no") > orders.versions.last_batch(batch_id.query)
    )
    updates = pending_lines.withColumns(
        {"first_amount": col("amount"), "versions": lit(1)}
    )
    orders.merge(
        with_versions(updates.drop("merge_no"), ["created_at", "doc_id"]), batch_id
    )
    return orders.versions.read().select(
        *_ORDER_KEY, "amount", "first_amount", f"{LAST_VERSION}.doc_id", "versions"
    )


def estimate_distinct_orders(documents: DataFrame, output_dir: str) -> DataFrame:
    """Append daily sketches to ``<output_dir>/sketches`` and estimate distinct counts.

    The estimates cover all stored sketches and are unaffected by duplicates.
    """
    sketches = reports.build_daily_sketches(documents)
    path = f"{output_dir}/sketches"
    sketches.write.parquet(path, mode="append")
    return reports.estimate_distinct_counts(
        read_output(documents.sparkSession, path, sketches.schema)
    )

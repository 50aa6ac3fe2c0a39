"""Validate and total order documents, each a JSON object mapping order ids to amounts.

Documents are parsed and aggregated map-side before deduplication, so valid payloads are not
shuffled when only totals are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    exists,
    forall,
    lit,
    map_from_arrays,
    when,
)

from millrace.functions.formats import format_amount
from millrace.functions.strict_json import number_members
from millrace.operators.reshape import map_to_rows, with_computed_once

# Prefix for every report line.
REPORT_LABEL = "Total order value is: "

AMOUNT_LIMIT = 1e15
MONEY_TYPE = "decimal(38,2)"


def _is_within_limit(written: Column) -> Column:
    magnitude = F.abs(written.cast("double"))
    # A value just below the limit rounds up to it as a double, so check the text for a leading 9.
    return (magnitude < AMOUNT_LIMIT) | (
        (magnitude == AMOUNT_LIMIT) & written.rlike(r"\A[-0.]*9")
    )


def _to_cents(written: Column) -> Column:
    # Treat tiny amounts as zero: casting 1e-999999999 to a decimal would expand all its digits.
    is_significant = F.abs(written.cast("double")) > 0.001
    return when(is_significant, written).otherwise("0").cast("decimal(18,2)")


def validate_documents(documents: DataFrame) -> DataFrame:
    """Add ``orders`` (a valid payload's distinct members) and ``problem`` (the rejection reason).

    A payload is valid if it is one strict JSON object in which each key's last value is a number
    below ``AMOUNT_LIMIT`` in magnitude.
    """
    orders = col("orders")
    amounts = orders["number"]
    rejection_reason = (
        when(col("payload").isNull(), "missing_payload")
        .when(orders.isNull(), "not_a_json_object")
        .when(exists(amounts, lambda amount: amount.isNull()), "amount_not_a_number")
        .when(~forall(amounts, _is_within_limit), "amount_too_large")
    )
    parsed_docs = with_computed_once(documents, "orders", number_members("payload"))
    validated_docs = with_computed_once(parsed_docs, "problem", rejection_reason)
    return validated_docs.withColumn("orders", when(is_valid(), orders))


def is_valid() -> Column:
    """Return whether a document passed ``validate_documents``."""
    return col("problem").isNull()


def rejected_payload() -> Column:
    """Return the payload to quarantine if a document failed validation, otherwise null."""
    return when(~is_valid(), col("payload"))


def exact_value() -> Column:
    """Sum a validated document's amounts as decimals, rounding each to the nearest cent."""
    accumulator_type = "decimal(28,2)"
    return aggregate(
        col("orders.number"),
        lit(0).cast(accumulator_type),
        lambda acc, amount: (acc + _to_cents(amount)).cast(accumulator_type),
    )


def compute_document_values(
    documents: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with ``order_count`` and exact ``value``, null if invalid."""
    return (
        validate_documents(documents)
        .select(
            "doc_id",
            *keep,
            array_size("orders").cast("bigint").alias("order_count"),
            exact_value().alias("value"),
        )
        .distinct()
    )


def compute_document_totals(documents: DataFrame) -> DataFrame:
    """Return one row per document with its total and report line, or rejection reason and payload.

    Amounts are summed as doubles from left to right, so the total is independent of partitioning.
    """
    total = aggregate(
        col("orders.number"), lit(0.0), lambda acc, amount: acc + amount.cast("double")
    )
    return (
        validate_documents(documents)
        .select(
            "doc_id",
            is_valid().alias("valid"),
            array_size("orders").cast("bigint").alias("order_count"),
            total.alias("total_order_value"),
            "problem",
            rejected_payload().alias("payload"),
        )
        .distinct()
        .withColumn("report_line", format_amount("total_order_value", REPORT_LABEL))
    )


def explode_order_lines(documents: DataFrame) -> DataFrame:
    """Explode valid documents into one row per order. An empty document yields one null order."""
    deduplicated_docs = documents.select(
        "doc_id", "account_id", "created_at", "payload"
    ).distinct()
    amounts = map_from_arrays("orders.name", col("orders.number").cast("array<double>"))
    valid_docs = (
        validate_documents(deduplicated_docs)
        .filter(is_valid())
        .withColumn("amounts", amounts)
    )
    return map_to_rows(valid_docs, "amounts", "order_id", "amount").select(
        "doc_id", "order_id", "account_id", "created_at", "amount"
    )

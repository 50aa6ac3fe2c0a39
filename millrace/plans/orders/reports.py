"""Reports over order documents. Monetary amounts are summed as exact decimals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from millrace.functions.times import utc_date, week_start
from millrace.operators.periods import assign_period, period_days, period_start
from millrace.operators.ranking import top_n_per_group
from millrace.operators.totals import sum_or_zero, total_value
from millrace.plans.orders.documents import (
    MONEY_TYPE,
    REPORT_LABEL,
    validate_documents,
    compute_document_values,
    is_valid,
)

# 2**14 buckets keep a sketch within 16 KB and its standard error near 0.8 percent.
SKETCH_PRECISION = 14


def _with_created_day(documents: DataFrame) -> DataFrame:
    return documents.dropna(subset="created_at").withColumn(
        "day", utc_date("created_at")
    )


def _explode_periods(df: DataFrame, period_kinds: Sequence[str]) -> DataFrame:
    """Explode each row by period kind, adding the start of the period containing its ``day``."""
    return df.withColumn("period_kind", explode(lit(list(period_kinds)))).withColumn(
        "period_start", period_start("day", col("period_kind"))
    )


def compute_grand_total(documents: DataFrame) -> DataFrame:
    """Return one row with document and order counts, the total value and its report line."""
    return (
        compute_document_values(documents)
        .agg(
            count("*").alias("documents"),
            count_if(col("value").isNull()).alias("rejected"),
            sum_or_zero("order_count").alias("order_count"),
            sum_or_zero("value").cast(MONEY_TYPE).alias("total_order_value"),
        )
        .withColumn(
            "report_line",
            concat(lit(REPORT_LABEL), col("total_order_value").cast("string")),
        )
    )


def assign_document_periods(documents: DataFrame) -> DataFrame:
    """Assign each document to a day and week, flagging it as late if received after that day."""
    df = documents.select("doc_id", "created_at", "received_at").distinct()
    df = assign_period(assign_period(df, "created_at", "day"), "created_at", "week")
    is_late = utc_date("received_at") >= col("day_end")
    return df.withColumn("late", is_late).drop("created_at", "received_at")


def compute_period_totals(documents: DataFrame) -> DataFrame:
    """Sum order value per day and per week, with the subtotal received after the period ended."""
    doc_values = compute_document_values(
        _with_created_day(documents), keep=["day", "received_at"]
    )
    period_end = date_add("period_start", period_days(col("period_kind")))
    late_value = when(utc_date("received_at") >= period_end, col("value"))
    return (
        _explode_periods(doc_values, ["day", "week"])
        .groupBy("period_kind", "period_start")
        .agg(
            count("value").alias("documents"),
            sum_or_zero("order_count").alias("order_count"),
            sum_or_zero("value").cast(MONEY_TYPE).alias("total_order_value"),
            sum_or_zero(late_value).cast(MONEY_TYPE).alias("late_value"),
        )
        .filter(col("documents") > 0)
    )


def rank_top_accounts(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` accounts with the highest order value in each week."""
    eligible_docs = _with_created_day(documents).dropna(subset="account_id")
    weekly_totals = (
        compute_document_values(eligible_docs, keep=["day", "account_id"])
        .groupBy(week_start("day").alias("week_start"), "account_id")
        .agg(
            count("value").alias("documents"),
            F.sum("value").cast(MONEY_TYPE).alias("total_order_value"),
        )
        .filter(col("documents") > 0)
    )
    ranked = top_n_per_group(
        weekly_totals, ["week_start"], [desc("total_order_value"), "account_id"], top_n
    )
    return ranked.select(
        "week_start", "place", "account_id", "documents", "total_order_value"
    )


def compute_account_totals(documents: DataFrame) -> DataFrame:
    """Sum the exact value of valid documents by account. Null account ids form their own group."""
    doc_values = compute_document_values(documents, keep=["account_id"]).dropna(
        subset="value"
    )
    return total_value(doc_values, "value", by=["account_id"], name="total_order_value")


def summarize_rejections(documents: DataFrame) -> DataFrame:
    """Count invalid documents by account and rejection reason, with an example document id."""
    return (
        validate_documents(documents)
        .filter(~is_valid())
        .groupBy("account_id", "problem")
        .agg(
            count_distinct("doc_id").alias("documents"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.max("doc_id").alias("example_doc_id"),
        )
    )


def build_daily_sketches(documents: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of each day's order ids and accounts.

    Sketches ignore duplicates, so no extra shuffle is needed to deduplicate redelivered documents.
    """
    order_id = col("order_id")
    # Sketches skip empty strings, which are valid order ids, so count hashes instead.
    order_hash = when(order_id.isNotNull(), xxhash64(order_id))
    return (
        validate_documents(_with_created_day(documents))
        .filter(is_valid())
        .select("day", "account_id", explode_outer("orders.name").alias("order_id"))
        .groupBy("day")
        .agg(
            hll_sketch_agg(order_hash, SKETCH_PRECISION).alias("orders"),
            hll_sketch_agg("account_id", SKETCH_PRECISION).alias("accounts"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and accounts per day, per week and overall from daily sketches."""
    return (
        _explode_periods(sketches, ["day", "week", "all"])
        .groupBy("period_kind", "period_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("orders")).alias("distinct_orders"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("distinct_accounts"),
        )
    )

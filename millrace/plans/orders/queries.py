"""Run order jobs and reports on a data directory. Each job writes to a new work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.orders import documents, jobs, reports
from millrace.session import new_work_folder
from millrace.sources.datasets import load


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each document, write its report line and quarantine invalid documents."""
    output_dir = new_work_folder(spark, "order-totals")
    return jobs.report_document_totals(load(spark, data_dir, "order_docs"), output_dir)


def order_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total of all documents and write it as a one-line report."""
    output_dir = new_work_folder(spark, "grand-total")
    return jobs.report_grand_total(load(spark, data_dir, "order_docs"), output_dir)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order in each valid document."""
    return documents.explode_order_lines(load(spark, data_dir, "order_docs"))


def order_current_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest amount into a keyed table with one row per order."""
    output_dir = new_work_folder(spark, "order-amounts")
    return jobs.merge_current_amounts(load(spark, data_dir, "order_docs"), output_dir)


def assign_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a day and week, and flag late arrivals."""
    return reports.assign_document_periods(load(spark, data_dir, "order_docs"))


def order_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and late-arriving order value per day and per week."""
    return reports.compute_period_totals(load(spark, data_dir, "order_docs"))


def order_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten accounts by order value."""
    return reports.rank_top_accounts(load(spark, data_dir, "order_docs"))


def order_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact total order value per account."""
    return reports.compute_account_totals(load(spark, data_dir, "order_docs"))


def order_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid documents by account and rejection reason."""
    return reports.summarize_rejections(load(spark, data_dir, "order_docs"))


def distinct_orders_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and accounts per period from stored daily sketches."""
    output_dir = new_work_folder(spark, "order-sketches")
    return jobs.estimate_distinct_orders(
        load(spark, data_dir, "order_docs"), output_dir
    )

from decimal import Decimal

import pytest

from millrace.plans.orders import jobs, queries, sql
from millrace.sources.datasets import load
from millrace.sources.keyed import KeyedTable
from tests.support import (
    assert_rows_equal,
    make_df,
    instant,
    read_report_lines,
    run_sql,
    read_job_output,
    to_tuples,
)

THREE_ORDERS = '{"1001": 301.27, "1002": 433.21, "1003": 502.22}'


def make_order_docs_df(spark, *payloads):
    return make_df(
        spark,
        "order_docs",
        [
            (doc_id, 1, instant(), instant(), payload)
            for doc_id, payload in enumerate(payloads)
        ],
    )


def test_report_has_one_line_per_valid_document_from_latest_run(spark, tmp_path):
    jobs.report_document_totals(make_order_docs_df(spark, '{"old": 1}'), tmp_path)
    totals = jobs.report_document_totals(
        make_order_docs_df(spark, THREE_ORDERS, "{}", "[]"), tmp_path
    )
    lines = ["Total order value is: 1236.70", "Total order value is: 0.00"]
    assert_rows_equal(
        totals,
        [
            (0, True, 3, 1236.7, lines[0]),
            (1, True, 0, 0.0, lines[1]),
            (2, False, None, None, None),
        ],
    )
    assert_rows_equal(read_report_lines(spark, tmp_path), zip(lines))


def test_invalid_documents_are_quarantined_with_reason(spark, tmp_path):
    # The invalid payloads are synthetic test data.
    expected_reasons = {
        None: "missing_payload",
        '{"a": 1': "not_a_json_object",
        '{"a": "1"}': "amount_not_a_number",
        '{"a": -1e15}': "amount_too_large",
        '{"a": 1e999}': "amount_too_large",
    }
    jobs.report_document_totals(
        make_order_docs_df(spark, *expected_reasons, '{"a": 999999999999999.999}'),
        tmp_path,
    )
    assert_rows_equal(
        read_job_output(spark, tmp_path, "quarantine").select("payload", "problem"),
        expected_reasons.items(),
    )


def test_document_total_sums_in_key_insertion_order(spark, tmp_path):
    payload = '{"b": 0, "c": 9e14, "a": -9e14, "b": 0.01}'
    totals = jobs.report_document_totals(make_order_docs_df(spark, payload), tmp_path)
    assert totals.first().total_order_value == 0


def test_grand_total_rounds_each_exact_decimal_amount_to_cents(spark, tmp_path):
    amounts = [
        "2.675",
        "-0.005",
        "2.67499999999999999999e0",
        "123456789012345.675",
        "1e-999999999",
    ]
    total = jobs.report_grand_total(
        make_order_docs_df(spark, *[f'{{"a": {amount}}}' for amount in amounts], ""),
        tmp_path,
    )
    line = "Total order value is: 123456789012351.02"
    assert_rows_equal(total, [(6, 1, 5, Decimal("123456789012351.02"), line)])
    assert_rows_equal(read_report_lines(spark, tmp_path), [(line,)])


def test_merging_overlapping_batches_matches_full_load(spark, awkward_dir, tmp_path):
    order_docs = load(spark, awkward_dir, "order_docs")
    for batch_filter in ("doc_id >= 150", "doc_id < 250", "true"):
        merged = jobs.merge_current_amounts(order_docs.filter(batch_filter), tmp_path)
    assert_rows_equal(merged, run_sql(sql.ORDER_CURRENT_AMOUNTS, awkward_dir))


def test_new_document_rewrites_one_file_even_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    payloads = [f'{{"order {i}": 1}}' for i in range(200)]
    original_files = set(
        jobs.merge_current_amounts(
            make_order_docs_df(spark, *payloads), tmp_path
        ).inputFiles()
    )
    updated_docs = make_order_docs_df(spark, *payloads, '{"order 7": 2}')
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(KeyedTable, "merge", None)
        jobs.merge_current_amounts(updated_docs, tmp_path)
    merged = jobs.merge_current_amounts(updated_docs, tmp_path)
    assert_rows_equal(merged.filter("versions > 1"), [(1, "order 7", 2.0, 1.0, 200, 2)])
    assert (
        len(original_files) == 16
        and len(original_files.difference(merged.inputFiles())) == 1
    )


def test_strict_total_raises_on_malformed_object(spark, tmp_path):
    jobs.report_strict_total(
        make_df(spark, "value string", [(THREE_ORDERS,), ("{}",)]), tmp_path
    )
    with pytest.raises(Exception, match="not a JSON object of numbers"):
        jobs.report_strict_total(
            make_df(spark, "value string", [('{"a": null}',)]), tmp_path
        )
    assert_rows_equal(
        read_report_lines(spark, tmp_path), [("Total order value is: 1236.70",)]
    )


def assert_close_to_exact(estimates, data_dir):
    approx_counts = {row[:2]: row[2:] for row in to_tuples(estimates)}
    exact_counts = {
        row[:2]: row[2:]
        for row in to_tuples(run_sql(sql.EXACT_DISTINCT_ORDERS, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    for period, counts in exact_counts.items():
        for estimate, count in zip(approx_counts[period], counts):
            assert abs(estimate - count) <= 0.05 * count


def test_distinct_count_estimates_are_within_tolerance(spark, data_dir):
    assert_close_to_exact(queries.distinct_orders_estimate(spark, data_dir), data_dir)


def test_sketches_merge_across_runs(spark, large_sample_dir, tmp_path):
    order_docs = load(spark, large_sample_dir, "order_docs")
    jobs.estimate_distinct_orders(order_docs.filter("doc_id % 3 > 0"), tmp_path)
    assert_close_to_exact(
        jobs.estimate_distinct_orders(order_docs.filter("doc_id % 3 < 2"), tmp_path),
        large_sample_dir,
    )

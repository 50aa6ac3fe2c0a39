"""Test that stream output is unaffected by batch boundaries, arrival order, restarts and crashes."""

import itertools
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from millrace.session import shared_folder
from millrace.sources.datasets import load, read_dataset_stream
from millrace.sources.folders import Folder
from millrace.streaming import air_quality, employees, orders, run_logs, sql
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_timestamp_ntz,
    day,
    instant,
    read_job_output,
)


def shuffled(rows):
    random.Random(12).shuffle(rows)
    return [rows[batch_index::3] for batch_index in range(3)]


def in_fetch_order(rows):
    rows.sort(key=lambda row: (row["fetched_at"], row["file_id"]))
    return [rows[:30], rows[30:70], rows[70:]]


def whole_batches_newest_first(rows):
    day_ranges = [(10, 14), (1, 4), (3, 11)]
    return [
        [row for row in rows if start <= row["logical_date"].day <= end]
        for start, end in day_ranges
    ]


# Maps each job to its input dataset, batching function and SQL for the expected result.
JOBS = {
    orders.update_daily_totals: ("order_docs", shuffled, sql.ORDER_TOTALS_STREAM),
    employees.apply_downloads: (
        "employee_files",
        in_fetch_order,
        sql.EMPLOYEE_SYNC_STREAM,
    ),
    employees.apply_batches_in_any_order: (
        "employee_staging",
        whole_batches_newest_first,
        sql.EMPLOYEE_LATE_BATCHES_STREAM,
    ),
    air_quality.ingest_new_responses: (
        "aq_responses",
        shuffled,
        sql.AIR_QUALITY_INGEST_STREAM,
    ),
    air_quality.update_alerts: (
        "aq_snapshots",
        shuffled,
        sql.AIR_QUALITY_ALERTS_STREAM,
    ),
    run_logs.update_task_states: ("task_logs", shuffled, sql.TASK_STATE_STREAM),
    run_logs.update_error_rates: ("task_logs", shuffled, sql.ERROR_RATE_STREAM),
    run_logs.update_incidents: ("task_logs", shuffled, sql.ERROR_BURSTS_STREAM),
}


class LandingDirectory:
    """A streaming source directory that receives Parquet files for one dataset."""

    def __init__(self, spark, base_dir, dataset):
        self.spark = spark
        self.path = base_dir / "inbox"
        self.dataset = dataset
        self.path.mkdir()
        self.numbers = itertools.count(1)

    def deliver(self, rows):
        file_number = next(self.numbers)
        file_path = self.path / f"{file_number}.parquet"
        pq.write_table(make_arrow_table(self.dataset, rows), file_path)
        os.utime(file_path, (file_number, file_number))

    def stream(self):
        return read_dataset_stream(
            self.spark, str(self.path), self.dataset, files_per_batch=1
        )


def crash_after_every_commit(monkeypatch):
    """Simulate a crash after each commit and after the first quarantine append."""
    original_move = Folder.move
    original_write = DataFrameWriter.parquet
    append_counter = itertools.count()

    def write_and_crash(*args, mode=None, **kwargs):
        original_write(*args, mode=mode, **kwargs)
        if mode == "append" and next(append_counter) == 0:
            raise RuntimeError("made-up crash")

    def move_and_crash(*args):
        original_move(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Folder, "move", move_and_crash)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_crash)


def test_invalid_document_is_quarantined_once(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "order_docs")
    for _ in range(2):
        landing_dir.deliver([(1, None, None, instant(), "[]")])
    assert_rows_equal(
        orders.update_daily_totals(landing_dir.stream(), tmp_path),
        [(None, None, 1, 1, 0)],
    )
    assert_rows_equal(
        read_job_output(spark, tmp_path, "quarantine"), [(1, "not_a_json_object", "[]")]
    )


def test_late_stale_snapshot_does_not_restore_retracted_alert(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "aq_snapshots")
    assert_rows_equal(air_quality.update_alerts(landing_dir.stream(), tmp_path), [])
    for day_number, aqi, expected_alerts in [
        (2, 160.0, [(1, make_timestamp_ntz(), day(2), 160.0)]),
        (3, None, []),
        (1, 300.0, []),
    ]:
        landing_dir.deliver(
            [
                {
                    "location_id": 1,
                    "logical_date": day(day_number),
                    "reading_time": make_timestamp_ntz(),
                    "us_aqi": aqi,
                }
            ]
        )
        assert_rows_equal(
            air_quality.update_alerts(landing_dir.stream(), tmp_path), expected_alerts
        )


def test_late_error_merges_two_incidents_across_midnight(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "task_logs")
    initial_entries = set(os.listdir(shared_folder(spark)))
    for minutes in ([-5000, -10, 10], [0], []):
        landing_dir.deliver(
            [
                ("w", "r", "t", 1, minute, instant(24, minutes=minute), "error")
                for minute in minutes
            ]
        )
    incidents_df = run_logs.update_incidents(landing_dir.stream(), tmp_path)
    isolated_ts, start_ts, end_ts = (
        instant(24, minutes=minute) for minute in (-5000, -10, 10)
    )
    assert_rows_equal(
        incidents_df,
        [("w", isolated_ts, isolated_ts, 1, 0), ("w", start_ts, end_ts, 3, 0)],
    )
    assert set(os.listdir(shared_folder(spark))) == initial_entries

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, translate, when

from millrace.plans.run_logs import files, messages, predictions, queries, sql
from millrace.plans.run_logs.attempts import (
    ATTEMPT_KEY,
    TASK_RUN_KEY,
    summarize_task_runs,
)
from millrace.sources.datasets import load
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    instant,
    run_sql,
    read_job_output,
    to_tuples,
)


def test_reingesting_appended_logs_creates_no_duplicates(spark, tmp_path):
    # The log lines are synthetic test data.
    error_detail = [
        {
            "exc_type": "KeyError",
            "exc_value": "k",
            "is_cause": False,
            "frames": [{"lineno": 4}],
        }
    ]
    line = json.dumps(
        {
            "timestamp": "2026-04-01T00:00:00Z",
            "level": "error",
            "signal": -9,
            "error_detail": error_detail,
        }
    )
    run_id = "manual__2026-04-01T00:00:00.5+00:00"
    task_log = (
        tmp_path
        / f"logs/dag_id=a%20b/run_id={run_id}/task_id=t/map_index=3/attempt=2.log"
    )
    parser_log = tmp_path / "logs/dag_processor/2026-04-01/main/team/a.py.log"
    for path in (task_log, parser_log, tmp_path / "logs/stray.log"):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{line}\n\nplain text\n")

    def ingest():
        files.ingest_logs(files.scan_run_logs(spark, str(tmp_path / "logs")), tmp_path)

    ingest()
    task_log.write_text(task_log.read_text() + line)
    ingest()
    records = read_job_output(spark, tmp_path, "records")
    assert_rows_equal(
        records.select(
            "record_no", "dag_id", "run_id", "map_index", "attempt", "source_file"
        ),
        [
            (1, "a%20b", run_id, 3, 2, None),
            (4, "a%20b", run_id, 3, 2, None),
            (1, None, None, None, None, "team/a.py"),
        ],
    )
    assert_rows_equal(
        records.selectExpr("ts", "signal_no", "error_detail[0].frames[0].lineno"),
        [(instant(), -9, 4)] * 3,
    )
    assert_rows_equal(
        read_job_output(spark, tmp_path, "quarantine").drop("file_path"),
        [(3, "plain text")] * 2,
    )


def test_ingesting_log_directory_matches_ingesting_log_files_table(
    spark, sample_dir, tmp_path
):
    for file in load(spark, sample_dir, "log_files").collect():
        (tmp_path / file.file_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file.file_path).write_bytes(file.body.encode())
    lines = files.ingest_logs(
        files.scan_run_logs(spark, str(tmp_path)), tmp_path / "out"
    )
    assert_matches_sql(lines, sql.RUN_LOG_INGEST, sample_dir)


def test_log_reports_separate_mapped_tasks_and_overwrite_previous_output(
    spark, tmp_path
):
    def make_log_file_row(path, level):
        line = {"timestamp": "2026-04-01T00:00:00Z", "level": level, "event": "made up"}
        return (path, instant(), json.dumps(line))

    task_dir = "dag_id=w/run_id=r/task_id=t"
    logs = [
        make_log_file_row(f"{task_dir}/map_index={index}/attempt=1.log", "error")
        for index in (0, 1)
    ]
    logs += [
        make_log_file_row(f"dag_processor/2026-04-01/main/{name}.py.log", "error")
        for name in "ab"
    ]
    logs += [
        make_log_file_row(f"{task_dir}/{suffix}.log", "info")
        for suffix in ("attempt=1", "map_index=1/attempt=2")
    ]
    for batch in (logs[:2], logs):
        files.ingest_logs(make_df(spark, "log_files", batch), tmp_path)
        attempts = files.write_log_reports(spark, tmp_path)
    assert_rows_equal(
        attempts.select("map_index", "attempt", "records", "outcome"),
        [
            (None, 1, 1, "succeeded"),
            (0, 1, 1, "failed"),
            (1, 1, 1, "recovered"),
            (1, 2, 1, "recovered"),
        ],
    )
    assert_rows_equal(
        read_job_output(spark, tmp_path, "retries").select("attempts"),
        [(1,), (1,), (2,)],
    )
    assert_rows_equal(
        read_job_output(spark, tmp_path, "errors").select("failures", "dag_count"),
        [(4, 1)],
    )


def test_related_errors_with_different_messages_cluster_into_families(spark):
    def make_exception(exc_type, message, function_name=None):
        return {
            "exc_type": exc_type,
            "exc_value": message,
            "frames": function_name and [{"filename": "lib.py", "name": function_name}],
        }

    # Each inner list is one synthetic error family; each member is an exception chain.
    families = [
        [
            [
                make_exception(
                    "Timeout", "gave up on the stock service after 30 ms", "wait"
                )
            ],
            [make_exception("Timeout", "no reply", "wait")],
            [make_exception("Timeout", "Gave up on the fleet service after 7 ms")],
            [
                make_exception("StepError", "stopped", "step"),
                make_exception("Timeout", None, "wait"),
            ],
        ],
        [
            [make_exception("KeyError", "'a'", "pick")],
            [make_exception("KeyError", "'b c'", "pick")],
            [make_exception("KeyError", "'e'")],
        ],
        [[make_exception("KeyError", "'d'", "other")]],
        [[make_exception("ValueError", "no reply", "wait")]],
        [[make_exception(None, None)]],
    ]
    failures = [
        (family_index, error_detail)
        for family_index, family in enumerate(families)
        for error_detail in family
    ]
    rows = [
        {
            "dag_id": "w",
            "record_no": record_no,
            "ts": instant(family_index),
            "log_level": "error",
            "error_detail": error_detail,
        }
        for record_no, (family_index, error_detail) in enumerate(failures)
    ]
    result = messages.cluster_error_families(make_df(spark, "task_logs", rows + rows))
    family_summaries = result.select(
        "family_id", "first_seen", "family_failures"
    ).distinct()
    assert_rows_equal(
        family_summaries.drop("family_id"),
        [
            (instant(family_index), len(family))
            for family_index, family in enumerate(families)
        ],
    )


def test_every_error_record_is_in_one_family(spark, data_dir):
    error_count_sql = f"{sql.ATTEMPTS_CTE} SELECT count(*) FROM records WHERE is_error"
    variants = queries.error_families(spark, data_dir).collect()
    family_sizes = {row.family_id: row.family_failures for row in variants}
    [(expected,)] = to_tuples(run_sql(error_count_sql, data_dir))
    assert (
        sum(row.failures for row in variants) == sum(family_sizes.values()) == expected
    )


def test_every_held_out_attempt_gets_a_risk_score(spark, data_dir):
    risks = queries.task_failure_risk(spark, data_dir)
    assert_matches_sql(
        risks.where("risk BETWEEN 0 AND 1").drop("risk"), sql.FAILURE_CASES, data_dir
    )


def test_failure_predictions_meet_roc_auc_threshold(spark, large_sample_dir):
    risks = queries.task_failure_risk(spark, large_sample_dir)
    risks_pdf = risks.toPandas()
    num_positives = risks_pdf.failed.sum()
    num_negatives = (~risks_pdf.failed).sum()
    auc = (
        risks_pdf.risk.rank()[risks_pdf.failed].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
    assert num_positives >= 200 and auc >= 0.7
    assert predictions.evaluate_failure_predictions(
        risks
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)


def test_every_held_out_attempt_gets_a_duration_estimate(spark, data_dir):
    estimates = queries.task_duration_estimate(spark, data_dir).where(
        "predicted_s BETWEEN 0 AND 1e9"
    )
    expected = run_sql(sql.DURATION_CASES, data_dir).drop_columns("training_median")
    assert_rows_equal(estimates.drop("predicted_s"), expected)


def test_duration_predictions_outperform_training_median_baseline(spark, sample_dir):
    holdout_pdf = run_sql(sql.DURATION_CASES, sample_dir).to_pandas()
    baseline_error = np.abs(
        np.log1p(holdout_pdf.actual_s) - np.log1p(holdout_pdf.training_median)
    ).mean()
    metrics = predictions.evaluate_duration_predictions(
        queries.task_duration_estimate(spark, sample_dir)
    ).first()
    assert metrics.attempts >= 500 and metrics.log_error <= 0.7 * baseline_error


@pytest.mark.parametrize(
    "predict", [predictions.predict_failures, predictions.predict_durations]
)
def test_predictions_have_no_data_leakage_from_current_or_later_attempts(
    spark, sample_dir, predict
):
    logs = load(spark, sample_dir, "task_logs")
    tasks = load(spark, sample_dir, "dag_tasks")
    as_of = lit(instant(days=25, minutes=30))
    # Make every attempt that is still running at as_of, or starts after it, end much later.
    modified_logs = logs.withColumn(
        "ts", when(col("ts") > as_of, instant(days=60)).otherwise(col("ts"))
    )
    started_attempts = logs.where(col("ts") <= as_of).select(*ATTEMPT_KEY)
    results = [
        predict(df, tasks, queries.DEFAULT_CUTOFF).drop("actual_s")
        for df in (logs, modified_logs)
    ]
    join_keys = [name for name in ATTEMPT_KEY if name in results[0].columns]
    before, after = (
        result.join(started_attempts, join_keys, "semi") for result in results
    )
    still_running = summarize_task_runs(logs).where(col("ended_at") > as_of)
    assert not before.join(still_running, list(TASK_RUN_KEY), "semi").isEmpty()
    assert_rows_equal(before, after)


def test_frequent_message_counts_are_exact_on_high_cardinality_input(spark):
    bucket = col("id") % 1000
    unique_message = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    event_text = (
        when(bucket < 5, concat(lit("row "), "id"))
        .when((bucket < 10) & (col("id") > 5), "one too few")
        .when(bucket >= 700, "hot")
        .otherwise(unique_message)
    )
    logs = spark.range(200_000, numPartitions=8).select(event_text.alias("event_text"))
    assert_rows_equal(
        messages.find_frequent_messages(logs), [("row #", 1000), ("hot", 60_000)]
    )

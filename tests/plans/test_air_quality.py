import json
import logging
import random
from urllib.parse import parse_qs, urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, input_file_name, raise_error, year

from millrace.operators import timeseries
from millrace.plans.air_quality import (
    anomalies,
    forecast,
    jobs,
    queries,
    responses,
    sql,
)
from millrace.plans.air_quality.fine_share import fine_particle_share
from millrace.sources.datasets import MEASURES, load
from millrace.sources.parquet import scan_parquet
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_timestamp_ntz,
    day,
    make_df,
    instant,
    run_sql,
    read_job_output,
    to_tuples,
)

ONE_HOUR = ["2026-04-01T00:00"]


def body(**hourly):
    return json.dumps({"hourly": hourly})


def make_responses_df(spark, *rows):
    """Build a responses DataFrame from ``(location_id, day number, body)`` tuples."""
    return make_df(
        spark,
        "aq_responses",
        [
            (response_id, row[0], day(row[1]), instant(), 200, row[2])
            for response_id, row in enumerate(rows)
        ],
    )


def make_pm10_body(*values):
    return body(time=ONE_HOUR * len(values), pm10=values)


def test_request_urls(spark):
    locations = [
        (1, None, None, 5.0, -0.0004),
        (2, None, None, None, 1.0),
        (3, None, None, 1.0, float("inf")),
    ]
    expected_url = (
        "https://air.example/v1/air-quality?latitude=5.0&longitude=-0.0004&hourly=pm10%2Cpm2_5"
        "%2Ccarbon_monoxide%2Cnitrogen_dioxide%2Csulphur_dioxide%2Cozone%2Ceuropean_aqi%2Cus_aqi"
        "&timezone=UTC"
    )
    assert_rows_equal(
        responses.build_request_urls(make_df(spark, "aq_locations", locations)),
        [(1, expected_url), (2, None), (3, None)],
    )


def test_coordinates_round_trip_through_request_urls(spark, data_dir):
    urls = dict(to_tuples(queries.air_quality_request_urls(spark, data_dir).dropna()))
    locations = load(spark, data_dir, "aq_locations")
    valid_locations = locations.dropna(subset=["latitude", "longitude"]).collect()
    assert len(urls) == len(valid_locations)
    for location in valid_locations:
        query = parse_qs(urlsplit(urls[location.location_id]).query)
        assert all(
            float(query[name][0]) == location[name]
            for name in ("latitude", "longitude")
        )


def test_invalid_responses_are_quarantined_once_with_reason(spark, tmp_path):
    # The invalid response bodies are synthetic test data.
    expected_reasons = {
        None: "request_failed",
        make_pm10_body(1)[:-1]: "not_a_json_object",
        make_pm10_body(float("nan")): "not_a_json_object",
        make_pm10_body("n/a"): "wrong_type",
        body(time=ONE_HOUR, ozone=None): "wrong_type",
        "{}": "no_times",
        body(time=ONE_HOUR, ozone=[]): "ragged_arrays",
        body(time=["2026-04-31T00:00"]): "bad_time",
        make_pm10_body(1e99).replace("99", "999"): "not_finite",
    }
    for _ in range(2):
        snapshots = jobs.merge_responses(
            make_responses_df(
                spark, *[(1, 1, payload) for payload in expected_reasons]
            ),
            tmp_path,
        )
    assert_rows_equal(snapshots, [])
    assert_rows_equal(
        read_job_output(spark, tmp_path, "quarantine").select("body", "problem"),
        expected_reasons.items(),
    )


def test_audit_includes_every_response(spark, data_dir):
    audit = queries.air_quality_response_audit(spark, data_dir)
    assert_rows_equal(
        audit.select("response_id"),
        load(spark, data_dir, "aq_responses").select("response_id"),
    )
    valid_responses = audit.where("outcome IN ('snapshot', 'superseded')")
    assert_matches_sql(valid_responses, sql.USABLE_RESPONSES, data_dir)


def test_rerun_overwrites_only_refetched_snapshots(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "millrace")
    jobs.ingest(
        make_responses_df(
            spark,
            (1, 1, make_pm10_body(1)),
            (1, 2, make_pm10_body(2)),
            (2, 2, make_pm10_body(3)),
            (1, 3, make_pm10_body(4)),
        ),
        tmp_path,
    )
    first_day_files = scan_parquet(
        spark, jobs.snapshot_path(tmp_path, day(1))
    ).inputFiles()
    refetched = make_responses_df(
        spark,
        (1, 1, make_pm10_body(9)),
        (1, 2, make_pm10_body(20.5, None)),
        (2, 2, "{"),
        (1, 3, make_pm10_body()),
    )
    snapshots = jobs.ingest(refetched, tmp_path, [day(2), day(3)])
    expected = [
        (1, day(1), 1.0),
        (1, day(2), 20.5),
        (1, day(2), None),
        (2, day(2), 3.0),
    ]
    assert_rows_equal(snapshots.select("location_id", "logical_date", "pm10"), expected)
    assert (
        scan_parquet(spark, jobs.snapshot_path(tmp_path, day(1))).inputFiles()
        == first_day_files
    )
    assert_rows_equal(
        scan_parquet(spark, tmp_path / "snapshots").select(snapshots.columns), snapshots
    )
    assert pq.read_table(tmp_path / "snapshots").num_rows == 4
    assert "/air_quality_20260401.parquet/" in first_day_files[0]
    assert spark.table(jobs.ANALYSIS_TABLE).count() == 3
    assert "20.5" in caplog.text


def test_extreme_timestamps_are_preserved(spark, tmp_path):
    timestamps = ["0001-01-01T00:00", "9999-12-31T23:00"]
    snapshots = jobs.ingest(
        make_responses_df(
            spark, (1, 1, body(time=timestamps, pm10=[2, 4], pm2_5=[1, 1]))
        ),
        tmp_path,
    )
    shares = fine_particle_share(snapshots).select(year("reading_time"), "fine_share")
    assert_rows_equal(shares, [(1, 0.5), (9999, 0.25)])


def test_empty_snapshot_clears_only_its_date_partition(spark, tmp_path):
    snapshots = make_df(spark, "aq_snapshots", [(1, day(1)), (2, day(2))])
    jobs.write_snapshots(snapshots, tmp_path)
    jobs.write_snapshots(snapshots.limit(0), tmp_path, [day(1)])
    assert_rows_equal(
        jobs.read_snapshots(spark, tmp_path), snapshots.where("location_id = 2")
    )
    assert scan_parquet(spark, jobs.snapshot_path(tmp_path, day(1))).isEmpty()


def test_failed_or_interrupted_write_preserves_snapshots(spark, tmp_path):
    snapshots = make_df(spark, "aq_snapshots", [(1, day(1))])
    jobs.write_snapshots(snapshots, tmp_path)
    with pytest.raises(Exception, match="lost midway"):
        failing_expr = raise_error("lost midway").cast("double")
        jobs.write_snapshots(
            jobs.read_snapshots(spark, tmp_path).withColumn("pm10", failing_expr),
            tmp_path,
        )
    assert_rows_equal(jobs.read_snapshots(spark, tmp_path), snapshots)
    partition = tmp_path / "snapshots/logical_date=2026-04-01"
    partition.rename(partition.with_name(f".{partition.name}.old"))
    merged = jobs.merge_responses(
        make_responses_df(spark, (2, 1, make_pm10_body(1))), tmp_path
    )
    assert_rows_equal(merged.select("location_id"), [(1,), (2,)])


def assert_cluster_quality(spark, data_dir):
    cycles = {row[0]: row[1:] for row in to_tuples(run_sql(sql.DAILY_CYCLES, data_dir))}
    result = queries.air_quality_location_clusters(spark, data_dir).toPandas()
    assert sorted(result.location_id) == sorted(cycles)
    if not cycles:
        return
    levels = np.array([cycles[location_id][0] for location_id in result.location_id])
    profiles = (
        np.array([cycles[location_id][1] for location_id in result.location_id])
        / levels[:, None]
    )
    assert set(result.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[result.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(result.mean_level, levels)
    assert np.allclose(
        result.distance, distances[result.index, result.cluster_id], atol=1e-6
    )
    assert np.mean(distances.argmin(axis=1) == result.cluster_id) >= 0.99


def test_locations_are_assigned_to_nearest_centroid(spark, data_dir):
    assert_cluster_quality(spark, data_dir)


def test_locations_are_assigned_to_nearest_centroid_on_large_sample(
    spark, large_sample_dir
):
    assert_cluster_quality(spark, large_sample_dir)


def test_every_held_out_reading_gets_a_forecast(spark, data_dir):
    forecasts = queries.air_quality_forecast(spark, data_dir)
    assert_matches_sql(forecasts.drop("predicted"), sql.FORECAST_CASES, data_dir)
    assert all(0 <= row.predicted < float("inf") for row in forecasts.collect())


def test_forecast_outperforms_previous_day_baseline(spark, large_sample_dir):
    metrics = forecast.forecast_scores(
        queries.air_quality_forecast(spark, large_sample_dir)
    ).first()
    assert metrics.readings >= 10_000
    assert metrics.forecast_error <= 0.95 * metrics.baseline_error


def test_forecast_partition_size_stays_bounded_with_many_locations(spark, monkeypatch):
    monkeypatch.setattr(timeseries, "_ROWS_PER_TASK", 200)
    rows = [
        {
            "location_id": location_id,
            "logical_date": day(2),
            "reading_time": make_timestamp_ntz(hour),
            "pm2_5": 5.0,
        }
        for location_id in range(3000)
        for hour in (0, 24)
    ]
    forecasts = forecast.forecast_fine_particles(
        make_df(spark, "aq_snapshots", rows), day(2)
    )
    # Each task writes its own file, so per-file row counts give the partition sizes.
    sizes = [size for _, size in forecasts.groupBy(input_file_name()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 200


def test_forecast_has_no_data_leakage_from_last_24_hours(spark, sample_dir):
    snapshots = load(spark, sample_dir, "aq_snapshots")
    modified_snapshots = snapshots.withColumn(
        "pm2_5", expr("if(reading_time > '2026-04-13 06:00', 500, pm2_5)")
    )
    forecasts = [
        forecast.forecast_fine_particles(df, day(13))
        .where("reading_time <= '2026-04-14 06:00'")
        .drop("actual")
        for df in (snapshots, modified_snapshots)
    ]
    assert forecasts[0].count() > 500
    assert_rows_equal(
        forecasts[0],
        forecasts[1].join(forecasts[0], ["location_id", "reading_time"], "semi"),
    )


def test_every_hour_with_a_non_null_measure_has_an_anomaly_score(spark, data_dir):
    scored = queries.air_quality_anomalies(spark, data_dir).where(
        "abs(score) < double('inf')"
    )
    expected_sql = f"""{sql.READINGS_CTE}
        SELECT location_id, reading_time, count(*)::INT AS measures
        FROM cells WHERE value IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        scored.select("location_id", "reading_time", "measures"), expected_sql, data_dir
    )


def test_injected_anomalies_are_detected_and_attributed_to_correct_measure(
    spark, sample_dir
):
    rng = random.Random(11)
    rows = run_sql(sql.AIR_QUALITY_CURRENT, sample_dir).to_pylist()
    injected = {}
    # Inject synthetic decimal-point errors into one measure of a few hourly readings. The AQI
    # values are derived from PM2.5, so they are scaled up along with it.
    for row in rng.sample(rows, 80):
        measure = rng.choice(MEASURES)
        if (row[measure] or 0) > 0:
            row[measure] *= 10
            for aqi_col in ("european_aqi", "us_aqi") if measure == "pm2_5" else ():
                row[aqi_col] = row[aqi_col] and row[aqi_col] * 4
            injected[row["location_id"], row["reading_time"]] = measure
    scored = anomalies.score_readings(make_df(spark, "aq_snapshots", rows))
    flagged = scored.where("anomalous").collect()
    detected = {
        (row.location_id, row.reading_time): row.suspect_measure for row in flagged
    }
    assert sum(
        detected.get(key) == measure for key, measure in injected.items()
    ) >= 0.9 * len(injected)
    assert len(detected.keys() - injected.keys()) <= 0.02 * len(rows)

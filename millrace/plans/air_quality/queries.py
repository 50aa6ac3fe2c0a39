"""Air quality jobs and reports over a data directory. Jobs write to a new work directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.air_quality import (
    anomalies,
    archive,
    forecast,
    jobs,
    places,
    responses,
    series,
)
from millrace.plans.air_quality.fine_share import fine_particle_share
from millrace.session import materialize, new_work_folder
from millrace.sources.datasets import dataset_path, load
from millrace.sources.http import build_replay_requests, replay_transport
from millrace.sources.outputs import replace_output
from millrace.sources.parquet import scan_parquet
from millrace.sources.reports import report_scores


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "aq_snapshots")


def _load_snapshots_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_snapshots(spark, data_dir), load(spark, data_dir, "aq_locations")


def air_quality_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the API request URL for each location."""
    return responses.build_request_urls(load(spark, data_dir, "aq_locations"))


def air_quality_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded responses with bounded retries and return each request's outcome."""
    recorded_df = load(spark, data_dir, "aq_responses")
    requests = build_replay_requests(
        recorded_df, responses.SNAPSHOT_KEY, jobs.RETRIES + 1
    )
    base_dir = new_work_folder(spark, "air-fetch")
    return jobs.fetch_responses(requests, replay_transport, base_dir).drop(
        "fetched_at", "body"
    )


def air_quality_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses, populate the analysis table and return the daily snapshots."""
    base_dir = new_work_folder(spark, "air-ingest")
    return jobs.ingest(load(spark, data_dir, "aq_responses"), base_dir)


def air_quality_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response as ``snapshot``, ``superseded`` or with its validation error."""
    return responses.audit_responses(load(spark, data_dir, "aq_responses"))


def air_quality_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into the existing snapshots and return the result."""
    base_dir = new_work_folder(spark, "air-rerun")
    jobs.write_snapshots(_load_snapshots(spark, data_dir), base_dir)
    return jobs.merge_responses(load(spark, data_dir, "aq_responses"), base_dir)


def air_quality_ingest_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new responses into the stored snapshots, then compute daily statistics."""
    base_dir = new_work_folder(spark, "air-analysis")
    jobs.write_snapshots(_load_snapshots(spark, data_dir), base_dir)
    jobs.merge_responses(load(spark, data_dir, "aq_responses"), base_dir)
    return jobs.analyze(spark, base_dir)


def air_quality_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot into the analysis table and return its first five rows."""
    snapshots = scan_parquet(spark, dataset_path(data_dir, "aq_snapshots"))
    return jobs.preview_latest_snapshot(
        snapshots, new_work_folder(spark, "air-preview")
    )


def air_quality_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each location's hourly series, using the latest snapshot for each hour."""
    readings = series.compact_snapshots(_load_snapshots(spark, data_dir))
    return replace_output(readings, new_work_folder(spark, "air-current"))


def air_quality_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage, mean, minimum and maximum per location and measure."""
    return series.compute_daily_stats(
        series.current_readings(_load_snapshots(spark, data_dir))
    )


def air_quality_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing PM2.5, PM10 and ozone means per location and hour."""
    return series.compute_rolling_means(_load_snapshots(spark, data_dir))


def air_quality_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with an unhealthy AQI."""
    return series.find_episodes(_load_snapshots(spark, data_dir))


def air_quality_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample PM2.5 to a complete hourly grid, interpolating short gaps."""
    return series.fill_hourly_gaps(_load_snapshots(spark, data_dir))


def air_quality_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the six pollutants at each location."""
    return series.compute_correlations(_load_snapshots(spark, data_dir))


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each daily snapshot with its name, row counts, time range and completeness."""
    return archive.build_manifest(_load_snapshots(spark, data_dir))


def air_quality_missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a location has no snapshot."""
    return archive.find_missing_snapshots(
        *_load_snapshots_and_locations(spark, data_dir)
    )


def air_quality_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much each snapshot revises the previous one."""
    return archive.summarize_revisions(_load_snapshots(spark, data_dir))


def air_quality_worst_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the highest peak AQI on each day."""
    return places.rank_worst_locations(*_load_snapshots_and_locations(spark, data_dir))


def air_quality_area_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours in each AQI band by area and day, with subtotals."""
    return places.count_hours_by_band(*_load_snapshots_and_locations(spark, data_dir))


def air_quality_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each measure per area."""
    return places.compute_area_percentiles(
        *_load_snapshots_and_locations(spark, data_dir)
    )


def air_quality_neighbor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily mean PM2.5 with that of its neighbors."""
    return places.compare_with_neighbors(
        *_load_snapshots_and_locations(spark, data_dir)
    )


def air_quality_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by their normalized daily PM2.5 profile."""
    return places.cluster_daily_cycles(_load_snapshots(spark, data_dir))


def air_quality_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 4, 13)
) -> DataFrame:
    """Return day-ahead forecasts from ``cutoff`` onward and report model and baseline error."""
    forecasts = materialize(
        forecast.forecast_fine_particles(_load_snapshots(spark, data_dir), cutoff)
    )
    report_scores(
        forecast.forecast_scores(forecasts), new_work_folder(spark, "forecast-scores")
    )
    return forecasts


def air_quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly reading's anomaly score and the measure that drives it."""
    return anomalies.score_readings(_load_snapshots(spark, data_dir))


def fine_share_in_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PM2.5/PM10 ratio in separate extract, transform and load steps."""
    return fine_particle_share(_load_snapshots(spark, data_dir))

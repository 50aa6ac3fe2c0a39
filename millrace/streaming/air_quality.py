"""Incrementally update hourly air quality readings and alerts from responses and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.plans.air_quality.responses import (
    SNAPSHOT_KEY,
    validate_responses,
    explode_hourly_readings,
    get_unusable_responses,
)
from millrace.plans.air_quality.series import (
    READING_KEY,
    current_readings,
    reading_date,
)
from millrace.session import materialize
from millrace.sources.outputs import append_new_rows, append_once, read_output
from millrace.sources.versioned import BatchId, VersionedTable
from millrace.streaming.incremental import (
    date_partition,
    refresh_derived_table,
    process_available,
)


def ingest_new_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Append hourly readings from new responses to ``<folder>/hours``, partitioned by logical date.

    Unusable responses are written to ``<folder>/quarantine`` with the rejection reason.
    """
    id_cols = ["response_id", "entry_no", *SNAPSHOT_KEY]

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        batch_df = materialize(batch_df)
        append_new_rows(
            get_unusable_responses(batch_df), f"{folder}/quarantine", ["response_id"]
        )
        delivery_id = f"batch-{batch.query}-{batch.number}"
        append_once(
            explode_hourly_readings(batch_df, id_cols),
            f"{folder}/hours",
            "logical_date",
            delivery_id,
        )

    stream_df = validate_responses(responses)
    process_available(stream_df, folder, process_batch)
    return read_output(
        stream_df.sparkSession,
        f"{folder}/hours",
        explode_hourly_readings(stream_df, id_cols).schema,
    )


def update_alerts(
    snapshots: DataFrame, folder: str, above_aqi: float = 150
) -> DataFrame:
    """Maintain the hours whose current ``us_aqi`` exceeds ``above_aqi`` in ``<folder>/alerts``.

    The state in ``<folder>/current`` also includes hours at or below the threshold. Otherwise, a
    late-arriving older snapshot could reinstate an alert that a newer one had cleared.
    """
    spark = snapshots.sparkSession
    state_table = VersionedTable(
        spark, f"{folder}/current", date_partition(reading_date())
    )
    alerts_table = VersionedTable(
        spark, f"{folder}/alerts", date_partition(reading_date())
    )

    def filter_above_threshold(readings_df: DataFrame) -> DataFrame:
        return readings_df.filter(col("us_aqi") > above_aqi)

    aqi_df = snapshots.select(*READING_KEY, "logical_date", "us_aqi")
    return refresh_derived_table(
        aqi_df,
        folder,
        state_table,
        current_readings,
        alerts_table,
        filter_above_threshold,
    )

"""Idempotent air quality jobs that write their output under a base directory."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, xxhash64
from pyspark.sql.types import StructType

from millrace.operators.lookup import lookup_join
from millrace.operators.ranking import latest_per_group, preview
from millrace.plans.air_quality.responses import (
    FETCH_ORDER,
    SNAPSHOT_KEY,
    validate_responses,
    explode_hourly_readings,
    is_usable,
    get_unusable_responses,
)
from millrace.plans.air_quality.series import (
    get_all_current_readings,
    compute_daily_stats,
)
from millrace.session import materialize, session_settings
from millrace.sources.bodies import SMALL_BATCH_SETTINGS
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import SCHEMAS, get_dataset_columns
from millrace.sources.http import Transport, fetch_json
from millrace.sources.outputs import (
    append_new_rows,
    read_output,
    replace_output,
    replace_partitions,
    restore_partitions,
)

log = logging.getLogger(__name__)

ANALYSIS_TABLE = "airquality_urban"
RETRIES = 3

_HOURLY_TIME_SCHEMA = "hourly struct<time: array<string>>"
_PREVIEW_ORDER = ("location_id", "reading_time", "logical_date")


def fetch_responses(
    requests: DataFrame,
    transport: Transport,
    base_dir: str,
    retries: int = RETRIES,
    connections: int | None = None,
) -> DataFrame:
    """Send one request per location and logical date, and return the final responses.

    The result is read back from ``<base_dir>/answers``, so later actions do not resend requests.
    Requests that fail after all retries are written to ``<base_dir>/failed_requests``.
    """
    # The live API returns no response ID, so derive one from the request key and fetch time.
    response_id = coalesce("response_id", xxhash64(*SNAPSHOT_KEY, "fetched_at"))
    fetched_df = fetch_json(
        requests, _HOURLY_TIME_SCHEMA, transport, retries, connections
    ).select(
        *SNAPSHOT_KEY,
        "tries",
        "succeeded",
        response_id.alias("response_id"),
        "http_status",
        array_size("decoded.hourly.time").alias("hours"),
        "fetched_at",
        "body",
    )
    with session_settings(requests.sparkSession, SMALL_BATCH_SETTINGS):
        responses = replace_output(fetched_df, f"{base_dir}/answers")
    replace_output(responses.where(~col("succeeded")), f"{base_dir}/failed_requests")
    return responses


def _snapshot_file_name(logical_date: dt.date | str) -> str:
    return f"air_quality_{str(logical_date).replace('-', '')}.parquet"


def snapshot_path(base_dir: str, logical_date: dt.date) -> str:
    """Return the Parquet path of the snapshot for ``logical_date``."""
    return f"{base_dir}/snapshots/logical_date={logical_date}/{_snapshot_file_name(logical_date)}"


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``<base_dir>/snapshots``, a Parquet dataset partitioned by logical date."""
    return read_output(
        spark, f"{base_dir}/snapshots", StructType.fromDDL(SCHEMAS["aq_snapshots"])
    )


def write_snapshots(
    df: DataFrame, base_dir: str, dates: Sequence[dt.date] = ()
) -> None:
    """Overwrite the partitions present in ``df``, and clear any of ``dates`` it has no rows for."""
    replace_partitions(
        df, f"{base_dir}/snapshots", "logical_date", dates, _snapshot_file_name
    )


def _filter_by_dates(df: DataFrame, dates: Sequence[dt.date] | None) -> DataFrame:
    return df if dates is None else df.where(col("logical_date").isin(list(dates)))


def merge_responses(responses: DataFrame, base_dir: str) -> DataFrame:
    """Replace the stored rows of each location and logical date with its latest valid response.

    Only date partitions with a valid response are read and rewritten, each atomically. Invalid
    responses replace nothing and go to ``<base_dir>/quarantine``. Returns all snapshots.
    """
    spark = responses.sparkSession
    validated_df = materialize(
        validate_responses(responses.select(get_dataset_columns("aq_responses")))
    )
    append_new_rows(
        get_unusable_responses(validated_df), f"{base_dir}/quarantine", ["response_id"]
    )

    valid_df = validated_df.where(is_usable())
    updates_df = explode_hourly_readings(
        latest_per_group(valid_df, SNAPSHOT_KEY, FETCH_ORDER)
    )
    affected_dates = [
        row[0] for row in valid_df.select("logical_date").distinct().collect()
    ]
    updated_keys_df = valid_df.select(*SNAPSHOT_KEY).distinct()
    restore_partitions(spark, f"{base_dir}/snapshots")
    unchanged_df = lookup_join(
        _filter_by_dates(read_snapshots(spark, base_dir), affected_dates),
        updated_keys_df,
        SNAPSHOT_KEY,
        "anti",
    )
    write_snapshots(unchanged_df.unionByName(updates_df), base_dir, affected_dates)
    return read_snapshots(spark, base_dir)


def analyze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite ``<base_dir>/daily_stats`` from the stored snapshots and return the result."""
    readings = get_all_current_readings(read_snapshots(spark, base_dir))
    return replace_output(compute_daily_stats(readings), f"{base_dir}/daily_stats")


def ingest(
    responses: DataFrame, base_dir: str, dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """Merge the responses for ``dates`` (default: all) into the snapshots and return all snapshots.

    Also overwrites the analysis table with those dates' snapshots and logs its first five rows.
    """
    snapshots = merge_responses(_filter_by_dates(responses, dates), base_dir)
    analysis_df = replace_table(
        _filter_by_dates(snapshots, dates), ANALYSIS_TABLE, f"{base_dir}/analysis"
    )
    string_cols = [col(name).cast("string") for name in analysis_df.columns]
    preview_pdf = preview(analysis_df, _PREVIEW_ORDER).select(*string_cols).toPandas()
    log.info(
        "first rows of %s:\n%s", ANALYSIS_TABLE, preview_pdf.to_string(index=False)
    )
    return snapshots


def preview_latest_snapshot(snapshots: DataFrame, base_dir: str) -> DataFrame:
    """Overwrite the analysis table with the latest snapshot.

    Returns the first five rows along with the table's total row count.
    """
    # Unlike a subquery, a literal date enables file and row group pruning in any storage layout.
    latest_date = snapshots.agg(F.max("logical_date")).first()[0]
    latest_df = snapshots.where(col("logical_date") == lit(latest_date))
    analysis_df = replace_table(latest_df, ANALYSIS_TABLE, f"{base_dir}/analysis")
    row_count = analysis_df.agg(count("*")).scalar().alias("table_rows")
    return preview(analysis_df, _PREVIEW_ORDER).select(
        "row_no", row_count, *analysis_df.columns
    )

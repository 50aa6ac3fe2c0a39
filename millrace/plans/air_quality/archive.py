"""Data quality reports for the snapshot archive: manifest, gaps and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from millrace.functions.formats import snapshot_name
from millrace.plans.air_quality.responses import SNAPSHOT_KEY
from millrace.plans.air_quality.series import READING_KEY
from millrace.sources.datasets import MEASURES


def build_manifest(snapshots: DataFrame, base_path: str = "snapshots") -> DataFrame:
    """Return the object name, coverage and completeness metrics for each snapshot date."""
    null_count = sum(col(name).isNull().cast("int") for name in MEASURES)
    return (
        snapshots.groupBy(*SNAPSHOT_KEY, "reading_time")
        .agg(count("*").alias("copies"), F.max(null_count).alias("nulls"))
        .groupBy("logical_date")
        .agg(
            snapshot_name(base_path, "air_quality", "logical_date").alias(
                "snapshot_name"
            ),
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct("location_id").alias("locations"),
            F.min("reading_time").alias("first_time"),
            F.max("reading_time").alias("last_time"),
            F.sum("nulls").alias("null_values"),
        )
    )


def find_missing_snapshots(snapshots: DataFrame, locations: DataFrame) -> DataFrame:
    """Find each location's missing date ranges within the archive's overall date range.

    A sentinel date is added just outside each end of the range for every location. Missing ranges
    are then the gaps between consecutive dates, so no date spine is needed.
    """
    bounds = snapshots.select(
        array(F.min("logical_date") - 1, F.max("logical_date") + 1)
    ).scalar()
    sentinels = locations.select("location_id", bounds.alias("span")).select(
        "location_id", explode("span").alias("logical_date")
    )
    existing = (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .join(locations, "location_id", "semi")
    )
    logical_date = col("logical_date")
    next_date = lead(logical_date).over(
        Window.partitionBy("location_id").orderBy(logical_date)
    )
    return (
        existing.unionByName(sentinels)
        .select(
            "location_id",
            (logical_date + 1).alias("first_date"),
            (next_date - 1).alias("last_date"),
            (datediff(next_date, logical_date) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def summarize_revisions(snapshots: DataFrame) -> DataFrame:
    """Summarize how much each snapshot revises the readings it shares with the previous one."""
    window = Window.partitionBy(*READING_KEY).orderBy("logical_date")
    # Rows with the same date are exact duplicates, so compare only the first.
    is_first = lag("logical_date").over(window) < col("logical_date")
    changes = [
        when(is_first, F.abs(col(name) - lag(name).over(window))).alias(name)
        for name in MEASURES
    ]
    stats = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("hours"),
            count_if(col(name) > 0).alias("changed_hours"),
            avg(name).alias("mean_change"),
            F.max(name).alias("max_change"),
        )
        for name in MEASURES
    ]
    return (
        snapshots.select(*SNAPSHOT_KEY, *changes)
        .dropna("all", subset=MEASURES)
        .groupBy(*SNAPSHOT_KEY)
        .agg(array(*stats).alias("stats"))
        .select(*SNAPSHOT_KEY, inline("stats"))
        .filter(col("hours") > 0)
    )

"""One hourly series per location, compacted from overlapping snapshots, and what it shows."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    covar_pop,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from millrace.operators.timeseries import (
    TrailingMean,
    fill_gaps,
    add_lookback_columns,
    find_consecutive_runs,
)
from millrace.sources.datasets import MEASURES

HOUR = dt.timedelta(hours=1)
LOCATION = ("location_id",)
READING_KEY = ("location_id", "reading_time")

# The measures that are concentrations; the other two are indexes computed from them.
POLLUTANTS = MEASURES[:6]

# Each mean needs three quarters of its hours, as is usual for air quality limits.
ROLLING_MEANS = {
    "pm2_5_24h": TrailingMean("pm2_5", 24 * HOUR, 18),
    "pm10_24h": TrailingMean("pm10", 24 * HOUR, 18),
    "ozone_8h": TrailingMean("ozone", 8 * HOUR, 6),
}


def reading_date() -> Column:
    """The date of a reading."""
    return col("reading_time").cast("date").alias("reading_date")


def current_readings(snapshots: DataFrame, *extra: Column) -> DataFrame:
    """Each location and hour as the newest snapshot has it, nulls included.

    Picking each measure on its own keeps this a hash aggregate from which unused measures are
    pruned. It is safe because rows that tie on the date are exact copies. ``extra`` aggregates are
    placed before the measures.
    """
    return snapshots.groupBy(*READING_KEY).agg(
        F.max("logical_date").alias("logical_date"),
        *extra,
        *[
            max_by(name, "logical_date").alias(name)
            for name in MEASURES
            if name in snapshots.columns
        ],
    )


def compact_snapshots(snapshots: DataFrame) -> DataFrame:
    """The current readings, each with the number of snapshots that hold its hour."""
    dates = size(collect_set("logical_date")).cast("bigint")
    return current_readings(snapshots, dates.alias("snapshots"))


def get_all_current_readings(snapshots: DataFrame) -> DataFrame:
    """``current_readings`` for snapshots that may hold a time twice: each distinct row counts."""
    newest = F.max("logical_date").over(Window.partitionBy(*READING_KEY))
    return (
        snapshots.withColumn("newest", newest)
        .filter("logical_date = newest")
        .distinct()
    )


def compute_daily_stats(readings: DataFrame) -> DataFrame:
    """Coverage, mean, minimum and maximum for each location, date and measure."""
    stats = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("hours"),
            avg(name).alias("mean_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in MEASURES
    ]
    return (
        readings.groupBy("location_id", reading_date())
        .agg(array(*stats).alias("stats"))
        .select("location_id", "reading_date", inline("stats"))
    )


def compute_rolling_means(snapshots: DataFrame) -> DataFrame:
    """Trailing 24-hour particle means and 8-hour ozone means for each current reading."""
    readings = current_readings(snapshots)
    # Snapshot rows are at least as many as readings, and counting them needs no grouping.
    means = add_lookback_columns(
        readings, LOCATION, "reading_time", ROLLING_MEANS, snapshots.count()
    )
    return means.select(*READING_KEY, *ROLLING_MEANS)


def find_episodes(snapshots: DataFrame, above_aqi: float = 100) -> DataFrame:
    """Unbroken stretches of hours whose ``us_aqi`` is above ``above_aqi``."""
    unhealthy = col("us_aqi") > above_aqi
    found = find_consecutive_runs(
        current_readings(snapshots), LOCATION, "reading_time", unhealthy, HOUR, "us_aqi"
    )
    return found.withColumnsRenamed({"rows": "hours", "peak": "peak_aqi"})


def fill_hourly_gaps(
    snapshots: DataFrame, max_gap: dt.timedelta = 6 * HOUR
) -> DataFrame:
    """Each location's fine particles on a full hourly grid, with short gaps interpolated."""
    return fill_gaps(
        current_readings(snapshots), LOCATION, "reading_time", "pm2_5", HOUR, max_gap
    )


def compute_correlations(snapshots: DataFrame) -> DataFrame:
    """The Pearson correlation of each two pollutants at each location.

    It is null with fewer than three shared hours, or if either pollutant never varies in them.
    """
    pairs = list(itertools.combinations(POLLUTANTS, 2))
    shared = [
        when(
            col(a).isNotNull() & col(b).isNotNull(),
            struct(col(a).alias("a"), col(b).alias("b")),
        )
        for a, b in pairs
    ]
    a, b = col("shared.a"), col("shared.b")
    # Merged variances of a constant can miss zero by a hair, so the extremes decide instead.
    defined = (count(a) >= 3) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    names = lit([list(pair) for pair in pairs])[col("pair")]
    return (
        current_readings(snapshots)
        .select("location_id", posexplode(array(*shared)).alias("pair", "shared"))
        .groupBy("location_id", "pair")
        .agg(count(a).alias("hours"), when(defined, pearson).alias("correlation"))
        .select(
            "location_id",
            names[0].alias("measure_a"),
            names[1].alias("measure_b"),
            "hours",
            "correlation",
        )
    )

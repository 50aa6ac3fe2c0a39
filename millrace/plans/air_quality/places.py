"""Comparisons of current readings across locations and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    grouping,
    hour,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from millrace.functions.quantiles import named_quantiles
from millrace.operators.lookup import lookup_join
from millrace.operators.models import k_means
from millrace.operators.ranking import top_n_per_group
from millrace.operators.spatial import sum_of_neighbors
from millrace.plans.air_quality.series import LOCATION, current_readings, reading_date
from millrace.sources.datasets import MEASURES

# The inclusive upper bound of each band of the US air quality index.
AQI_BANDS = {"good": 50, "moderate": 100, "sensitive": 150, "unhealthy": float("inf")}
UNRATED = "unrated"


def _with_area(df: DataFrame, locations: DataFrame) -> DataFrame:
    return lookup_join(
        df, locations.select("location_id", "area"), LOCATION, stored=True
    )


def rank_worst_locations(
    snapshots: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` locations with the highest peak ``us_aqi`` on each date."""
    daily_peaks_df = (
        current_readings(snapshots)
        .dropna(subset="us_aqi")
        .groupBy(reading_date(), "location_id")
        .agg(F.max("us_aqi").alias("peak_aqi"), F.count("*").alias("hours"))
    )
    return (
        top_n_per_group(
            daily_peaks_df, ["reading_date"], [desc("peak_aqi"), "location_id"], top_n
        )
        .join(locations, "location_id", "left")
        .select(
            "reading_date",
            "place",
            "location_id",
            "location_name",
            "area",
            "peak_aqi",
            "hours",
        )
    )


def count_hours_by_band(snapshots: DataFrame, locations: DataFrame) -> DataFrame:
    """Count hours in each AQI band by area and date, with area subtotals and a grand total."""
    band = coalesce(
        *[when(col("us_aqi") <= bound, name) for name, bound in AQI_BANDS.items()],
        lit(UNRATED),
    )
    band_counts = {
        f"{name}_hours": count_if(col("band") == name) for name in [*AQI_BANDS, UNRATED]
    }
    daily_counts_df = (
        current_readings(snapshots)
        .withColumn("band", band)
        .groupBy("location_id", reading_date())
        .agg(*[count.alias(name) for name, count in band_counts.items()])
    )
    grain = (
        when(grouping("area") == 1, "all")
        .when(grouping("reading_date") == 1, "area")
        .otherwise("area_day")
    )
    return (
        _with_area(daily_counts_df, locations)
        .rollup("area", "reading_date")
        .agg(
            grain.alias("grain"),
            count_distinct("location_id").alias("locations"),
            *[F.sum(name).alias(name) for name in band_counts],
        )
        .select("grain", "area", "reading_date", "locations", *band_counts)
    )


def compute_area_percentiles(snapshots: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the approximate median and upper percentiles of each measure per area."""
    stats = [
        struct(
            lit(name).alias("measure"),
            F.count(name).alias("hours"),
            *named_quantiles(name),
        )
        for name in MEASURES
    ]
    return (
        _with_area(current_readings(snapshots), locations)
        .groupBy("area")
        .agg(array(*stats).alias("stats"))
        .select("area", inline("stats"))
        .filter(col("hours") > 0)
    )


def compare_with_neighbors(
    snapshots: DataFrame, locations: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Compare each location's daily mean PM2.5 with that of its neighbors within ``radius_km``."""
    valid_locations_df = locations.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    daily_means_df = (
        current_readings(snapshots)
        .dropna(subset="pm2_5")
        .groupBy("location_id", reading_date())
        .agg(avg("pm2_5").alias("own_mean"))
        .join(
            valid_locations_df.select("location_id", "latitude", "longitude"),
            "location_id",
        )
    )
    return sum_of_neighbors(
        daily_means_df, ["reading_date"], "own_mean", radius_km
    ).select(
        "location_id",
        "reading_date",
        "own_mean",
        "neighbors",
        try_divide("neighbor_sum", "neighbors").alias("neighbor_mean"),
    )


def cluster_daily_cycles(snapshots: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster locations by their mean-normalized daily PM2.5 profile using k-means.

    Only locations with values for all 24 hours of the day and a positive mean are included.
    """
    # Round so that profiles differing only by floating-point error compare equal.
    profile = transform(
        "cycle.mean", lambda mean: F.round(mean / col("mean_level"), 10)
    )
    profiles_df = (
        current_readings(snapshots)
        .dropna(subset="pm2_5")
        .groupBy("location_id", hour("reading_time").alias("hour"))
        .agg(avg("pm2_5").alias("mean"))
        .groupBy("location_id")
        .agg(
            avg("mean").alias("mean_level"),
            sort_array(collect_list(struct("hour", "mean"))).alias("cycle"),
        )
        .filter((size("cycle") == 24) & (col("mean_level") > 0))
        .select("location_id", "mean_level", profile.alias("profile"))
    )
    return k_means(profiles_df, "profile", num_clusters).drop("profile")

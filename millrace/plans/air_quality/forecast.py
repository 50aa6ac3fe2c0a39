"""Day-ahead PM2.5 forecasting.

The model has two components, both on a log scale so that spikes do not dominate: a seasonal mean
for each location and time of day, and a regression pooled across all locations that predicts
tomorrow's residual from today's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    when,
    zeroifnull,
)

from millrace.functions.times import DAY_US, clock_micros
from millrace.operators.lookup import lookup_join
from millrace.operators.models import fit_linear
from millrace.operators.timeseries import (
    LaggedValue,
    TrailingMean,
    add_lookback_columns,
)
from millrace.plans.air_quality.series import (
    HOUR,
    LOCATION,
    READING_KEY,
    current_readings,
)
from millrace.session import materialize

_FORECAST_HORIZON = 24 * HOUR

_BASELINE = {"baseline": LaggedValue("actual", _FORECAST_HORIZON)}
_FEATURES = {
    f"departure_{hours}h": TrailingMean(
        "departure", hours * HOUR, lag=_FORECAST_HORIZON
    )
    for hours in (1, 6)
}

# Cap log-scale forecasts so that exponentiating them cannot overflow.
_MAX_LOG_LEVEL = 700.0


def _log_level(column: str) -> Column:
    return log1p(greatest(column, lit(0.0)))


def _compute_residuals(snapshots: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add each reading's pre-cutoff seasonal mean (``usual``) and residual (``departure``)."""
    levels = (
        current_readings(snapshots)
        .dropna(subset="pm2_5")
        .select(
            *READING_KEY,
            col("pm2_5").alias("actual"),
            _log_level("pm2_5").alias("level"),
            pmod(clock_micros("reading_time"), lit(DAY_US)).alias("time_of_day"),
            (col("reading_time").cast("date") < lit(cutoff)).alias("is_training"),
        )
    )
    join_keys = ["location_id", "time_of_day"]
    training_level = when(col("is_training"), col("level"))
    seasonal_means = levels.groupBy(*join_keys).agg(
        avg(training_level).alias("usual"), count(training_level).alias("days")
    )
    return lookup_join(levels, seasonal_means, join_keys).withColumn(
        "departure", zeroifnull(col("level") - col("usual"))
    )


def forecast_fine_particles(snapshots: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fit on readings before ``cutoff`` and produce a day-ahead forecast for each later reading.

    ``baseline`` is the reading 24 hours earlier; readings without one are dropped. Locations with
    no data before the cutoff are forecast from the baseline alone.
    """
    residuals = _compute_residuals(snapshots, cutoff)
    readings = add_lookback_columns(
        residuals, LOCATION, "reading_time", _BASELINE | _FEATURES, snapshots.count()
    )
    samples = materialize(
        readings.dropna(subset="baseline").drop("level", "time_of_day")
    )
    # Unlike holdout readings, training readings contribute to their own seasonal mean. A
    # leave-one-out correction keeps the regression from underestimating residual persistence.
    correction = when(
        col("is_training"), col("departure") / (col("days") - 1)
    ).otherwise(0)
    features = [col(name) + correction for name in _FEATURES]
    predicted_residual = fit_linear(
        samples.filter("is_training"), features, col("departure") + correction
    )
    log_level = coalesce("usual", _log_level("baseline")) + predicted_residual
    predicted = expm1(least(greatest(log_level, lit(0.0)), lit(_MAX_LOG_LEVEL)))
    return samples.filter(~col("is_training")).select(
        *READING_KEY, "actual", "baseline", predicted.alias("predicted")
    )


def forecast_scores(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error (MAE) of the forecast and of the baseline."""
    return forecasts.agg(
        count("*").alias("readings"),
        avg(F.abs(col("predicted") - col("actual"))).alias("forecast_error"),
        avg(F.abs(col("baseline") - col("actual"))).alias("baseline_error"),
    )

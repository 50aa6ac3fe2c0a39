"""Anomaly scoring to distinguish faulty hourly readings from real pollution.

Real pollution causes correlated changes across measures, while a fault affects one in isolation.
Each location is therefore modeled by its mean daily cycle and the covariance of the residuals from
that cycle. Each reading is scored by the Mahalanobis distance of its residuals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    asinh,
    avg,
    bit_count,
    cbrt,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    getbit,
    greatest,
    hour,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from millrace.operators.lookup import lookup_join
from millrace.plans.air_quality.series import (
    LOCATION,
    POLLUTANTS,
    READING_KEY,
    current_readings,
)
from millrace.session import materialize
from millrace.sources.datasets import MEASURES

_NUM_MEASURES = len(MEASURES)
_UPPER_TRIANGLE = np.triu_indices(_NUM_MEASURES)

# Assume a noise floor of about 5% for every measure, even one with zero observed variance.
_NOISE_VARIANCE = 0.05**2

# Attribute an anomaly to a pollutant whose z-score, conditional on the others, exceeds this.
_ATTRIBUTION_Z_THRESHOLD = 4


def _precision_matrices(dim: int) -> Column:
    """Invert ``covariance``, restricted to the ``present`` measures among the first ``dim``."""

    @arrow_udf("array<double>")
    def invert(covariances: pa.Array, masks: pa.Array) -> pa.Array:
        present = (masks.to_numpy()[:, None] >> np.arange(dim)) & 1
        rows, columns = _UPPER_TRIANGLE
        matrices = np.empty((len(present), _NUM_MEASURES, _NUM_MEASURES))
        entries = covariances.flatten().to_numpy().reshape(len(present), -1)
        matrices[:, rows, columns] = matrices[:, columns, rows] = entries
        matrices = matrices[:, :dim, :dim] * (present[:, :, None] & present[:, None, :])
        inverses = np.linalg.inv(matrices + _NOISE_VARIANCE * np.eye(dim))
        flat = pa.FixedSizeListArray.from_arrays(inverses.ravel(), dim**2)
        return flat.cast(pa.list_(pa.float64()))

    return invert("covariance", "present")


def _squared_mahalanobis(precision: str) -> Column:
    """Compute the residuals' quadratic form from a flattened symmetric matrix's upper triangle."""
    terms = [
        f"{1 if row == column else 2} * {precision}[{row * _NUM_MEASURES + column}]"
        f" * {MEASURES[row]} * {MEASURES[column]}"
        for row, column in zip(*_UPPER_TRIANGLE)
    ]
    return expr(" + ".join(terms))


def _largest_residual(precision: str, dim: int) -> Column:
    """Return the ``measure`` with the largest absolute conditional z-score (``deviations``)."""

    def score_measure(measure: Column, row: Column) -> Column:
        weights = F.slice(precision, row * dim + 1, dim)
        products = zip_with(
            weights, array(*MEASURES[:dim]), lambda weight, x: weight * x
        )
        dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        z_score = when(
            getbit("present", row) == 1, F.abs(dot_product) / sqrt(weights[row])
        )
        return struct(z_score.alias("deviations"), measure.alias("measure"))

    return array_max(transform(lit(list(MEASURES[:dim])), score_measure))


def _compute_residuals(snapshots: DataFrame) -> DataFrame:
    """Subtract each measure's hour-of-day mean, on an asinh scale to support negative values.

    ``present`` is a bitmask of the reading's non-null measures.
    """
    levels = current_readings(snapshots).select(
        *READING_KEY,
        hour("reading_time").alias("hour"),
        coalesce(*[when(col(name) < 0, name) for name in MEASURES]).alias("negative"),
        *[asinh(name).alias(name) for name in MEASURES],
    )
    join_keys = ["location_id", "hour"]
    seasonal_means = levels.groupBy(*join_keys).agg(
        *[avg(name).alias(f"usual_{name}") for name in MEASURES]
    )
    residuals = [(col(name) - col(f"usual_{name}")).alias(name) for name in MEASURES]
    present = sum(
        col(name).isNotNull().cast("int") * 2**bit for bit, name in enumerate(MEASURES)
    )
    return lookup_join(levels, seasonal_means, join_keys).select(
        *READING_KEY, "negative", present.alias("present"), *residuals
    )


def _compute_covariances(residuals: DataFrame) -> DataFrame:
    """Compute each location's ``covariance``, with one row per distinct ``present`` bitmask."""
    values = [col(name) for name in MEASURES]
    # Normalize by per-measure counts, not pairwise ones, to keep the matrix positive semidefinite.
    counts = [greatest(count(value), lit(1)).cast("double") for value in values]
    entries = [
        zeroifnull(F.sum(values[row] * values[column]))
        / sqrt(counts[row] * counts[column])
        for row, column in zip(*_UPPER_TRIANGLE)
    ]
    covariances = residuals.groupBy(*LOCATION).agg(
        array(*entries).alias("covariance"), collect_set("present").alias("present")
    )
    return covariances.withColumn("present", explode("present"))


def score_readings(snapshots: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score every current reading that has at least one non-null measure.

    ``score`` is a z-score, comparable across readings with different numbers of ``measures``.
    ``anomalous`` is true if it exceeds ``threshold`` or any value is negative, which is physically
    impossible. ``suspect_measure`` then names the measure most likely to be faulty.
    """
    residuals = materialize(_compute_residuals(snapshots)).filter("present > 0")
    # Readings with the same location and set of measures share their precision matrices.
    model_key = [*LOCATION, "present"]
    models = _compute_covariances(residuals).select(
        *model_key,
        _precision_matrices(_NUM_MEASURES).alias("of_all"),
        _precision_matrices(len(POLLUTANTS)).alias("of_pollutants"),
    )
    fitted = lookup_join(residuals.fillna(0.0, list(MEASURES)), models, model_key)
    # The Wilson-Hilferty transform maps a chi-square value to a standard normal one.
    num_measures = bit_count("present")
    variance = 2 / (9 * num_measures)
    score = (cbrt(_squared_mahalanobis("of_all") / num_measures) - 1 + variance) / sqrt(
        variance
    )
    # A faulty pollutant also shifts the air quality indexes, which would mask it, so compare the
    # pollutants only with each other first.
    pollutant = _largest_residual("of_pollutants", len(POLLUTANTS))
    pollutant_outlier = when(
        pollutant["deviations"] > _ATTRIBUTION_Z_THRESHOLD, pollutant
    )
    outlier = pollutant_outlier.otherwise(_largest_residual("of_all", _NUM_MEASURES))[
        "measure"
    ]
    suspect = coalesce("negative", when(col("score") > threshold, outlier))
    scored = fitted.withColumn("score", score).withColumn("suspect_measure", suspect)
    return scored.select(
        *READING_KEY,
        num_measures.alias("measures"),
        "score",
        col("suspect_measure").isNotNull().alias("anomalous"),
        "suspect_measure",
    )

"""Models trained with Spark MLlib and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    exp,
    lit,
    max_by,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from millrace.operators.totals import sum_or_zero
from millrace.session import materialize

Center = Sequence[float]

# Light L2 regularization keeps the fit solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-3

# Clustering has converged once at most this fraction of points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 200


def _as_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(float(model.intercept)))


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    examples = train_df.select(
        _as_vector(features), label.cast("double").alias("label")
    )
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(examples),
        features,
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    Falls back to the Laplace-smoothed positive rate if either class has no examples.
    """
    names = [f"feature_{index}" for index in range(len(features))]
    # Training makes many passes, so collapse duplicate examples into weighted rows first.
    examples = materialize(
        train_df.select(label, *features)
        .toDF("label", *names)
        .groupBy("label", *names)
        .count()
    )
    class_counts = dict(examples.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4, weightCol="count")
    model = estimator.fit(
        examples.select(_as_vector(names), col("label").cast("double"), "count")
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def probability_scores(
    df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of metrics: ``rows``, ``positives``, ``area_under_roc`` and ``brier_score``.

    For ranking, probabilities are rounded to five decimals to bound the single-task sort. Ties
    count as half.
    """
    is_positive = col(label_col)
    bins = df.groupBy(F.round(probability_col, 5).alias("step")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.sum((col(probability_col) - is_positive.cast("double")) ** 2).alias("misses"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    positives = sum_or_zero("positives")
    negatives = sum_or_zero("negatives")
    return bins.withColumn("wins", col("positives") * negatives_below).agg(
        (positives + negatives).alias("rows"),
        positives.alias("positives"),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        try_divide(F.sum("misses"), positives + negatives).alias("brier_score"),
    )


def _distances(vector_col: str, centers: Sequence[Center]) -> Column:
    def distance_to(center: Column) -> Column:
        squared_diffs = zip_with(vector_col, center, lambda x, y: (x - y) * (x - y))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(lit([list(map(float, center)) for center in centers]), distance_to)


def _nearest_center(distances_col: str) -> Column:
    return (array_position(distances_col, array_min(distances_col)) - 1).cast("int")


def k_means(points: DataFrame, vector_col: str, k: int, seed: int = 1) -> DataFrame:
    """Add ``cluster_id`` and the Euclidean ``distance`` from ``vector_col`` to its centroid.

    Produces exactly ``k`` non-empty clusters, or one per distinct vector if there are fewer.
    Spark's k-means guarantees neither this nor convergence, so its centers are refined until both
    hold. Only the centers are collected to the driver.
    """
    points = materialize(points)
    centers = [row[0] for row in points.select(vector_col).distinct().take(k + 1)]
    if not centers:
        return points.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    effective_k = min(k, len(centers))
    num_dims = len(centers[0])
    if len(centers) > k:
        features = points.select(array_to_vector(col(vector_col)).alias("features"))
        centers = (
            KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS)
            .fit(features)
            .clusterCenters()
        )

    mean = array(*[avg(col(vector_col)[index]) for index in range(num_dims)])
    for _ in range(_MAX_ITERATIONS):
        assigned = points.withColumn("_to", _distances(vector_col, centers)).withColumn(
            "cluster_id", _nearest_center("_to")
        )
        means = assigned.groupBy("cluster_id").agg(mean).collect()
        centers = [center for _, center in sorted(means)]
        scored = assigned.withColumn("_to", _distances(vector_col, centers))
        if len(centers) < effective_k:
            centers.append(scored.agg(max_by(vector_col, array_min("_to"))).first()[0])
            continue
        scored = scored.withColumn("distance", col("_to")[col("cluster_id")])
        needs_reassignment = (array_min("_to") < col("distance")).cast("double")
        if scored.agg(avg(needs_reassignment)).first()[0] <= _CONVERGENCE_TOLERANCE:
            return scored.drop("_to")
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")

import pytest
from pyspark.sql.functions import col, lit

from millrace.operators.models import (
    fit_linear,
    fit_logistic,
    k_means,
    probability_scores,
)
from tests.support import assert_rows_equal, make_df, to_tuples


@pytest.mark.parametrize("distinct", [0, 1, 3, 4, 5])
def test_k_means_uses_all_clusters_when_one_vector_dominates(spark, distinct):
    vectors = [([float(i), 0.0],) for i in range(distinct)]
    points_df = make_df(spark, "vector array<double>", vectors + vectors[:1] * 3000)
    cluster_ids = {row.cluster_id for row in k_means(points_df, "vector", 4).collect()}
    assert cluster_ids == set(range(min(distinct, 4)))


def test_fit_linear_handles_constant_and_duplicate_features(spark):
    df = spark.range(100)
    prediction = fit_linear(df, [col("id"), col("id"), lit(1)], 3 * col("id") + 5)
    assert df.filter("id = 50").select(prediction).first()[0] == pytest.approx(
        155, abs=0.01
    )


def test_fit_linear_on_single_row_predicts_its_label(spark):
    df = spark.range(1)
    assert to_tuples(df.select(fit_linear(df, [col("id")], lit(7)))) == [(7.0,)]


def test_fit_logistic_on_single_class_returns_smoothed_rate(spark):
    df = spark.range(8)
    assert df.select(fit_logistic(df, [col("id")], lit(False))).first()[0] == 0.1


def test_auc_gives_half_credit_for_tied_scores(spark):
    df = make_df(
        spark,
        "score double, label boolean",
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
    )
    assert_rows_equal(probability_scores(df, "score", "label"), [(4, 2, 3.5 / 4, 0.13)])

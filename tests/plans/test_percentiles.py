import pytest

from millrace.functions.quantiles import QUANTILES
from millrace.plans.air_quality.queries import air_quality_percentiles
from millrace.plans.air_quality.sql import AREA_VALUES
from millrace.plans.run_logs.queries import task_duration_percentiles
from millrace.plans.run_logs.sql import TASK_DURATIONS
from tests.support import run_sql, to_tuples

pytestmark = pytest.mark.parametrize(
    ("query", "values_sql"),
    [
        (air_quality_percentiles, AREA_VALUES),
        (task_duration_percentiles, TASK_DURATIONS),
    ],
    ids=["air quality", "durations"],
)


def assert_ranks_are_close(estimates, grouped_values):
    values_by_group = {row[:2]: row[2] for row in to_tuples(grouped_values)}
    estimates_by_group = {row[:2]: row[2:] for row in to_tuples(estimates)}
    assert estimates_by_group.keys() == values_by_group.keys()
    for group, (count, *quantiles) in estimates_by_group.items():
        values = values_by_group[group]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(QUANTILES.values(), quantiles):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.005) * count
            )
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.005) * count
            )


def test_percentile_rank_error_is_within_half_a_percent(
    spark, data_dir, query, values_sql
):
    assert_ranks_are_close(query(spark, data_dir), run_sql(values_sql, data_dir))


def test_percentiles_of_large_groups(spark, large_sample_dir, query, values_sql):
    assert_ranks_are_close(
        query(spark, large_sample_dir), run_sql(values_sql, large_sample_dir)
    )

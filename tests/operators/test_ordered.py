import random

import pytest
from pyspark.sql.functions import col, lit

from millrace.operators.ordered import OrderedGroups
from millrace.session import session_settings
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows, about a third of which share one hot key."""
    rng = random.Random(5)
    return [
        (rng.choice(["hot", rng.choice("abc"), f"k{rng.randrange(60)}"]), turn)
        + (rng.choice([None, -3, 1, 8]),)
        for turn in range(400)
    ]


@pytest.fixture(params=[0, 2, 16], ids=lambda bits: f"slices of {2**bits}")
def groups(spark, rows, request):
    df = make_df(spark, "key string, turn int, value int", rows).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return OrderedGroups(df, ["key"], ["turn"], slice_bits=request.param)


def get_preceding_values(rows, row):
    return [value for key, turn, value in rows if key == row[0] and turn < row[1]]


@pytest.mark.parametrize("count", [1, 3, 10])
def test_previous_values_cross_slice_boundaries(groups, rows, count):
    expected = [(*row, get_preceding_values(rows, row)[-count:]) for row in rows]
    assert_rows_equal(groups.with_previous("value", count, "before"), expected)


def test_prefix_sums_cross_slice_boundaries(groups, rows):
    expected = [
        (
            *row,
            len(get_preceding_values(rows, row)),
            sum(filter(None, get_preceding_values(rows, row))),
        )
        for row in rows
    ]
    assert_rows_equal(
        groups.with_sums_before({"rows": lit(1), "total": col("value")}), expected
    )

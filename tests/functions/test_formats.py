import datetime as dt
import random
from decimal import Decimal
from urllib.parse import urlencode

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions.formats import (
    ds_add,
    format_amount,
    request_url,
    shortest_decimal,
    snapshot_name,
)
from tests.support import evaluate_expression


def test_format_amount_rounds_exact_value_half_to_even(spark):
    rng = random.Random(3)
    amounts = [step / 1000 for step in range(-10_000, 10_001)]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randrange(-5, 25) for _ in range(20_000)]
    amounts += [
        rng.randrange(10**digits) + 0.005 for digits in range(1, 16) for _ in range(300)
    ]
    amounts += [999999999999999.875, 2**32 - 0.001, 2.0**32, 5e-324]
    assert evaluate_expression(spark, format_amount, "double", amounts) == [
        f"{amount:.2f}" for amount in amounts
    ]


def test_format_amount_adds_minus_sign_only_below_zero(spark):
    actual = evaluate_expression(
        spark,
        lambda amount: format_amount(amount, "Sum: "),
        "double",
        [-0.001, -0.0, None],
    )
    assert actual == ["Sum: -0.00", "Sum: 0.00", None]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=300
    )
)
def test_shortest_decimal_matches_repr_without_exponent(spark, numbers):
    for number, text in zip(
        numbers, evaluate_expression(spark, shortest_decimal, "double", numbers)
    ):
        integer_part, fractional_part = text.lstrip("-").split(".")
        assert integer_part.isdigit() and fractional_part.isdigit()
        assert Decimal(text) == Decimal(repr(number))


def test_shortest_decimal_handles_special_values(spark):
    numbers = [12.34, 5.0, 0.0004, 2e23, None, float("nan"), float("-inf")]
    expected = ["12.34", "5.0", "0.0004", "2" + "0" * 23 + ".0", None, None, None]
    assert evaluate_expression(spark, shortest_decimal, "double", numbers) == expected


def test_request_url_encodes_query_parameters(spark):
    def build_url(location):
        return request_url(
            "https://a.example/q",
            {"the place": location, "list": ["a", "b"], "z": "+1"},
        )

    query = urlencode({"the place": "é & co/1", "list": "a,b", "z": "+1"})
    assert evaluate_expression(spark, build_url, "string", ["é & co/1", None]) == [
        f"https://a.example/q?{query}",
        None,
    ]


def test_ds_add_crosses_month_and_year_boundaries(spark):
    dates = [dt.date(2021, 1, 1), dt.date(2024, 2, 25), dt.date(2024, 12, 28), None]
    actual = evaluate_expression(spark, lambda date: ds_add(date, 7), "date", dates)
    assert actual == ["2021-01-08", "2024-03-03", "2025-01-04", None]


def test_snapshot_name_includes_date(spark):
    actual = evaluate_expression(
        spark,
        lambda date: snapshot_name("base/", "air", date),
        "date",
        [dt.date(2026, 6, 5)],
    )
    assert actual == ["base/air_20260605.parquet"]

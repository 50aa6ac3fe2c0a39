import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.functions.formats import format_amount
from millrace.functions.strict_json import parse_json_map
from millrace.operators.periods import assign_period, select_due
from millrace.operators.reshape import (
    arrays_to_rows,
    fan_out,
    map_to_rows,
    select_measures,
    unpack_outputs,
)
from millrace.operators.routing import route_rows, write_branches
from millrace.operators.steps import apply_steps, arrow_step, pandas_step
from millrace.operators.totals import total_value
from millrace.session import session_settings
from tests.support import assert_rows_equal, day, make_df, instant

SERIES_SCHEMA = "id int, series struct<a: array<int>, `b c`: array<string>>"


def test_parse_explode_total_and_format_compose(spark):
    documents = make_df(
        spark, "text string", [('{"1001": 301.27, "1002": 433.21, "1003": 502.22}',)]
    )
    orders = map_to_rows(
        documents.select(parse_json_map("text").alias("orders")), "orders"
    )
    assert_rows_equal(
        total_value(orders, "value").select(format_amount("total_value")),
        [("1236.70",)],
    )


def test_total_value_is_zero_for_empty_input_and_raises_on_null(spark):
    assert_rows_equal(
        total_value(make_df(spark, "amount double", []), "amount"), [(0.0,)]
    )
    with pytest.raises(Exception, match="amount is null"):
        total_value(
            make_df(spark, "amount double", [(1.0,), (None,)]), "amount"
        ).collect()


def test_rows_with_empty_maps_are_preserved(spark):
    df = make_df(
        spark, "id int, entries map<string, int>", [(1, {}), (2, {"a": None, "b": 2})]
    )
    assert_rows_equal(
        map_to_rows(df, "entries"), [(1, None, None), (2, "a", None), (2, "b", 2)]
    )
    assert_rows_equal(unpack_outputs(df, "entries", ["b"]), [(1, None), (2, 2)])


def test_arrays_to_rows_preserves_null_positions(spark):
    rows = [(1, ([None, 2], ["x", None])), (2, ([3], None)), (3, ([], [])), (4, None)]
    assert_rows_equal(
        arrays_to_rows(make_df(spark, SERIES_SCHEMA, rows), "series", "place"),
        [(1, 1, None, "x"), (1, 2, 2, None), (2, 1, 3, None)],
    )


def test_arrays_to_rows_raises_on_length_mismatch(spark):
    with pytest.raises(Exception, match="differ in length"):
        arrays_to_rows(
            make_df(spark, SERIES_SCHEMA, [(1, ([1], []))]), "series"
        ).collect()


def test_select_measures_fills_missing_columns_with_null(spark):
    result = select_measures(
        make_df(spark, "id int, a int, other int", [(1, 2, 3)]), ["id"], ["a", "b"]
    )
    assert result.dtypes == [("id", "int"), ("a", "double"), ("b", "double")]
    assert_rows_equal(result, [(1, 2.0, None)])


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fan_out_numbers_each_copy(spark, count):
    result = fan_out(spark.range(1), count, {"label": "{}% of {}"})
    assert_rows_equal(result, [(0, i, f"{i}% of {i}") for i in range(count)])


def test_route_rows_uses_first_matching_rule(spark, tmp_path):
    df = make_df(spark, "size int", [(None,), (1,), (5,), (9,), (9,)])
    routed = route_rows(
        df, [(col("size") > 7, "large"), (col("size") > 3, "middle")], "rest"
    )
    result = write_branches(routed, str(tmp_path / "out"))
    assert_rows_equal(
        result, [(None, "rest"), (1, "rest"), (5, "middle"), (9, "large"), (9, "large")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "branch=middle")), [(5,)]
    )


def test_write_branches_starts_writing_before_input_is_exhausted(spark, tmp_path):
    output_dir = tmp_path / "out"

    def append_sentinel_after_writes_start(batches):
        yield from batches
        for _ in range(100):
            if len(list(output_dir.rglob("branch=*"))) == 5:
                yield pa.record_batch(
                    [[-1]], pa.schema([pa.field("id", pa.int64(), False)])
                )
                return
            time.sleep(0.2)

    df = spark.range(100_000, numPartitions=1)
    df = df.mapInArrow(append_sentinel_after_writes_start, "id bigint")
    rules = [(col("id") % 5 == i, f"part_{i}") for i in range(4)]
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        result = write_branches(route_rows(df, rules, "rest"), str(output_dir))
    assert_rows_equal(result.agg(F.count("*"), F.min("id")), [(100_001, -1)])


def test_pandas_spark_and_arrow_steps_run_in_order(spark):
    result = apply_steps(
        spark.range(6),
        pandas_step(lambda batch: batch + 1, "id bigint"),
        lambda df: df.where("id > 4"),
        arrow_step(
            lambda batch: batch.set_column(0, "id", pc.multiply(batch["id"], 10)),
            "id bigint",
        ),
    )
    assert_rows_equal(result, [(50,), (60,)])


def test_catchup_backfills_from_period_containing_start_date(spark):
    df = make_df(
        spark, "ts timestamp", [(instant(days=offset),) for offset in range(30)]
    )

    def count_due_rows(**options):
        return (
            select_due(df, "ts", "week", day(20), **options)
            .groupBy("period_start")
            .count()
        )

    assert_rows_equal(count_due_rows(), [(day(19), 7)])
    assert_rows_equal(
        count_due_rows(start=day(14), catchup=True), [(day(12), 7), (day(19), 7)]
    )
    assert_rows_equal(count_due_rows(start=day(21), catchup=True), [])
    with pytest.raises(ValueError, match="month"):
        assign_period(df, "ts", "month")

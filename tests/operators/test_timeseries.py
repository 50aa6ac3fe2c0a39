import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
)

from millrace.functions.times import MINUTE_US, SECOND_US, clock_time
from millrace.operators import timeseries
from millrace.operators.intervals import hourly_concurrency, merge_intervals
from millrace.operators.timeseries import (
    LaggedValue,
    TrailingMean,
    fill_gaps,
    add_lookback_columns,
    find_consecutive_runs,
)
from tests.support import assert_rows_equal, make_timestamp_ntz, make_df, instant

HOUR = dt.timedelta(hours=1)
SERIES_SCHEMA = "key int, time timestamp_ntz, value double"


def test_trailing_mean_covers_window_spanning_multiple_blocks(spark):
    rng = random.Random(10)
    rows = [
        (1, make_timestamp_ntz(hour), rng.choice([None, rng.random()]))
        for hour in rng.sample(range(2000), 400)
    ]

    def compute_expected_mean(window_end):
        values = [
            value
            for _, ts, value in rows
            if value is not None and window_end - 300 * HOUR < ts <= window_end
        ]
        return sum(values) / len(values) if len(values) >= 25 else None

    result = add_lookback_columns(
        make_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "time",
        {"mean": TrailingMean("value", 300 * HOUR, 25)},
    )
    assert_rows_equal(result, [(*row, compute_expected_mean(row[1])) for row in rows])


def test_trailing_mean_preserves_precision_after_large_spike(spark):
    values = [0.1, 1e300, 0.2, 0.3, None, 0.4]
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [(1, make_timestamp_ntz(hour), value) for hour, value in enumerate(values)],
    )
    lookbacks = {
        "mean": TrailingMean("value", 2 * HOUR),
        "before": LaggedValue("value", HOUR),
    }
    expected = zip([0.1, 5e299, 5e299, 0.25, 0.3, 0.4], [None, *values])
    assert_rows_equal(
        add_lookback_columns(df, ["key"], "time", lookbacks).select(*lookbacks),
        expected,
    )


def test_trailing_mean_preserves_large_value_despite_outlier_outside_window(spark):
    values = [1e30, *[10.0] * 58, 99999.0, 7.0]
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [(1, make_timestamp_ntz(hour), value) for hour, value in enumerate(values)],
    )
    lookbacks = {
        "mean": TrailingMean("value", 24 * HOUR),
        "lagged": TrailingMean("value", 5 * HOUR, lag=HOUR),
    }
    result = (
        add_lookback_columns(df, ["key"], "time", lookbacks)
        .filter("value IN (99999, 7)")
        .select(*lookbacks)
    )
    assert_rows_equal(result, [(100_229 / 24, 10.0), (100_226 / 24, 100_039 / 5)])


def test_trailing_mean_scales_to_per_second_data(spark):
    df = spark.range(300_000).select(
        lit(1).alias("key"), clock_time(col("id") * SECOND_US).alias("time"), "id"
    )
    means = add_lookback_columns(
        df, ["key"], "time", {"mean": TrailingMean("id", 24 * HOUR)}
    )
    assert means.filter("mean = (greatest(id - 86399, 0) + id) / 2").count() == 300_000


def test_lookback_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(timeseries, "_ROWS_PER_TASK", 1000)
    for row_count in (10_000, 40_000):
        df = spark.range(row_count).withColumn("time", clock_time(lit(0)))
        means = add_lookback_columns(
            df, ["id"], "time", {"mean": TrailingMean("id", HOUR)}
        )
        partition_counts = means.groupBy(spark_partition_id()).agg(
            count_if(means.mean == means.id)
        )
        sizes = [size for _, size in partition_counts.collect()]
        assert sum(sizes) == row_count and max(sizes) < 1200


def test_consecutive_run_spans_blocks_until_any_row_fails_condition(spark):
    rows = [
        (key, make_timestamp_ntz(hour), 9.0 if hour in (400, 700) else 5.0)
        for key in (1, 2)
        for hour in range(1000)
    ]
    # This extra row falls just before the block boundary at hour 24.
    rows.append((2, make_timestamp_ntz(23.5), 0.0))
    result = find_consecutive_runs(
        make_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "time",
        col("value") > 1,
        HOUR,
        "value",
    )
    assert_rows_equal(
        result,
        [
            (
                1,
                make_timestamp_ntz(0),
                make_timestamp_ntz(999),
                1000,
                9.0,
                make_timestamp_ntz(400),
            ),
            (
                2,
                make_timestamp_ntz(0),
                make_timestamp_ntz(23),
                24,
                5.0,
                make_timestamp_ntz(0),
            ),
            (
                2,
                make_timestamp_ntz(24),
                make_timestamp_ntz(999),
                976,
                9.0,
                make_timestamp_ntz(400),
            ),
        ],
    )


def test_fill_gaps_interpolates_short_gaps_and_marks_long_gaps_missing(spark):
    rows = [
        (1, make_timestamp_ntz(22), 0.0),
        (1, make_timestamp_ntz(26), 8.0),
        (1, make_timestamp_ntz(30_000), 1.0),
        (2, make_timestamp_ntz(0), None),
    ]
    grid = fill_gaps(
        make_df(spark, SERIES_SCHEMA, rows), ["key"], "time", "value", HOUR, 4 * HOUR
    )
    counts = grid.groupBy("origin").agg(
        count("*"), count_distinct("time"), F.sum("value")
    )
    assert_rows_equal(
        counts,
        [
            ("observed", 3, 3, 9.0),
            ("filled", 3, 3, 12.0),
            ("missing", 29_973, 29_973, None),
        ],
    )


def test_adjacent_and_zero_length_intervals_do_not_overlap(spark):
    intervals = [(0, 0.5), (0.5, 3), (0.75, 0.75), (2.25, 2.5), (2.25, 2.5), (5, 5)]
    df = make_df(
        spark,
        "start timestamp, end timestamp",
        [map(instant, interval) for interval in intervals],
    )
    assert_rows_equal(
        hourly_concurrency(df, "start", "end"),
        [
            (instant(0), 2, 1, 3600.0),
            (instant(1), 1, 1, 3600.0),
            (instant(2), 3, 3, 5400.0),
        ],
    )


def test_hourly_concurrency_handles_many_long_intervals_without_row_explosion(spark):
    start = timestamp_micros("id").alias("start")
    df = spark.range(200_000).select(
        start, timestamp_seconds(lit(8760 * 3600)).alias("end")
    )
    result = hourly_concurrency(df, "start", "end")
    assert_rows_equal(
        result.groupBy("intervals", "peak_active").count(), [(200_000, 200_000, 8760)]
    )


def test_nested_intervals_merge_into_enclosing_interval(spark):
    intervals = [(0, 100), (20, 21), (60, 61), (110, 110), (121, 122)]
    rows = [
        (1, instant(minutes=start), instant(minutes=end), 1) for start, end in intervals
    ]
    df = make_df(spark, "key int, start timestamp, end timestamp, count int", rows)
    assert_rows_equal(
        merge_intervals(df, ["key"], "start", "end", 10 * MINUTE_US, ["count"]),
        [
            (1, instant(), instant(minutes=110), 4),
            (1, instant(minutes=121), instant(minutes=122), 1),
        ],
    )

import datetime as dt

from millrace.functions.times import (
    clock_micros,
    clock_time,
    parse_instant,
    parse_time,
    utc_date,
    utc_midnight,
    week_start,
)
from tests.support import make_timestamp_ntz, day, evaluate_expression, instant

EPOCH = dt.datetime(1970, 1, 1)


def test_date_conversions_use_utc_including_before_epoch(spark):
    before_epoch = EPOCH.replace(tzinfo=dt.UTC) - dt.timedelta(microseconds=1)
    timestamps = [instant(24), instant(24, microseconds=-1), before_epoch]
    assert evaluate_expression(spark, utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate_expression(spark, utc_midnight, "date", [day(2)]) == [instant(24)]


def test_weeks_start_on_sunday(spark):
    assert evaluate_expression(spark, week_start, "date", [day(4), day(5), day(6)]) == [
        day(-2),
        day(5),
        day(5),
    ]


def test_timestamp_ntz_conversions_ignore_session_time_zone_dst(spark):
    timestamps = [
        dt.datetime(2026, 10, 4, 2, 30),
        dt.datetime(2026, 4, 5, 2, 30, 0, 7),
        dt.datetime(1, 1, 1),
    ]
    micros = [(ts - EPOCH) // dt.timedelta(microseconds=1) for ts in timestamps]
    assert (
        evaluate_expression(spark, clock_micros, "timestamp_ntz", timestamps) == micros
    )
    assert evaluate_expression(spark, clock_time, "bigint", micros) == timestamps


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    valid = {
        "2026-04-01T01:00": make_timestamp_ntz(1),
        "2026-04-01T01:00:59": make_timestamp_ntz(1, seconds=59),
    }
    invalid = [
        "2026-04-01",
        "2026-04-01 01:00",
        "2026-04-01T24:00",
        "2026-02-29T00:00",
        "0000-01-01T00:00",
    ]
    invalid += [
        "2026-04-01T01:00:60",
        "2026-04-01T01:00Z",
        "2026-04-01T01:00\n",
        "2026-4-1T1:00",
        None,
    ]
    actual = evaluate_expression(spark, parse_time, "string", [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_parse_instant_requires_z_suffix(spark):
    texts = [
        "2026-04-01T01:00Z",
        "2026-04-01T01:00:00.123456789Z",
        "2026-04-01T01:00:00+00:00",
        "nowZ",
    ]
    expected = [instant(1), instant(1, microseconds=123456), None, None]
    assert evaluate_expression(spark, parse_instant, "string", texts) == expected

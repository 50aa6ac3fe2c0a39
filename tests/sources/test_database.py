from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, nullif
from millrace.session import session_settings
from millrace.sources.database import (
    Connection,
    embedded_connection,
    find_connection,
    merge_jdbc,
    read_jdbc,
    write_jdbc,
)
from tests.support import assert_rows_equal, day, make_df

SCHEMA = "`The Key` bigint, text string, amount decimal(10,2), day date"
ROWS = [
    (-(2**63), None, None, None),
    (0, "", Decimal("1.50"), day(1)),
    (2**63 - 1, " It's\r\n🚚 " * 20_000, Decimal("-0.01"), day(2)),
]


@pytest.fixture
def connection(spark):
    return embedded_connection(spark)


def read_jdbc_table(spark, connection):
    return read_jdbc(spark, connection, "my table", "The Key")


def test_write_jdbc_round_trips_and_overwrites_existing_rows(spark, connection):
    write_jdbc(
        make_df(spark, SCHEMA, [(0, "old"), (5, "old")]),
        connection,
        "my table",
        "The Key",
    )
    write_jdbc(make_df(spark, SCHEMA, ROWS), connection, "my table", "The Key")
    assert_rows_equal(read_jdbc_table(spark, connection), ROWS)


def test_write_jdbc_deduplicates_rows_from_retried_tasks(
    spark, connection, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: (original_jdbc(*args), original_jdbc(*args)),
    )
    write_jdbc(make_df(spark, SCHEMA, ROWS), connection, "my table", "The Key")
    assert_rows_equal(read_jdbc_table(spark, connection), ROWS)


def test_failed_write_preserves_existing_rows(spark, connection):
    df = make_df(spark, SCHEMA, ROWS)
    write_jdbc(df, connection, "my table", "The Key")
    with pytest.raises(Exception, match="NULL"):
        write_jdbc(
            df.withColumn("The Key", nullif("The Key", lit(0))),
            connection,
            "my table",
            "The Key",
        )
    assert_rows_equal(read_jdbc_table(spark, connection), ROWS)


def test_merge_jdbc_updates_only_specified_columns_and_preserves_unmatched_rows(
    spark, connection
):
    def merge(rows):
        merge_jdbc(
            make_df(spark, SCHEMA, rows), connection, "my table", "The Key", ["text"]
        )

    merge(
        [
            (-(2**63), "old", None, day(9)),
            (5, "old", None, None),
            (2**63 - 1, "old", None, None),
        ]
    )
    long_text = ROWS[2][1]
    for _ in range(2):
        merge([*ROWS, (6, long_text)])
    with pytest.raises(Exception, match="NULL"):
        merge([(5, "lost"), (None, "bad")])
    expected = [(-(2**63), None, None, day(9)), ROWS[1], (5, "old", None, None)]
    expected += [(key, long_text, None, None) for key in (6, 2**63 - 1)]
    assert_rows_equal(read_jdbc_table(spark, connection), expected)


def test_connections_are_resolved_by_name(spark):
    # The URL and password are dummy test values.
    settings = {
        "spark.millrace.connection.hr.url": "jdbc:postgresql://db.example/hr",
        "spark.millrace.connection.hr.password": "made-up",
        "spark.millrace.connection.hr2.user": "other",
    }
    with session_settings(spark, settings):
        connection = find_connection(spark, "hr")
        assert connection == Connection(
            "jdbc:postgresql://db.example/hr", {"password": "made-up"}
        )
        assert "made-up" not in repr(connection)
        assert find_connection(spark, "hr2") is None

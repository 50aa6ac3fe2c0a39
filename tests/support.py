"""Helpers for building test data and comparing results."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.datasets import SCHEMAS, dataset_path
from millrace.sources.versioned import VersionedTable


def day(day_number):
    """Return the date for the given day of April 2026."""
    return dt.date(2026, 4, 1) + dt.timedelta(day_number - 1)


def make_timestamp_ntz(hours=0, **later):
    """Return a timezone-naive timestamp at the given offset from 2026-04-01 00:00."""
    return dt.datetime(2026, 4, 1) + dt.timedelta(hours=hours, **later)


def instant(hours=0, **later):
    """Return a UTC timestamp at the given offset from 2026-04-01 00:00."""
    return make_timestamp_ntz(hours, **later).replace(tzinfo=dt.UTC)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing values with null.

    ``schema`` is a DDL string or a dataset name.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC)
    return value


def to_tuples(rows):
    """Convert a DataFrame, Arrow table or list to a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(map(_normalize_value, row)) for row in rows]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB on the referenced datasets in ``data_dir``; return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if name in sql:
                path = Path(dataset_path(data_dir, name))
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the column names, types and rows match those of the reference SQL."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows_equal(actual, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate_expression(spark, expression, data_type, values):
    """Apply ``expression`` to a column of ``values`` and return Python objects in input order."""
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    results = df.select("position", expression(df["value"]).alias("result")).toArrow()
    return results.sort_by("position")["result"].to_pylist()


def write_dataset(data_dir, name, rows, num_files=4):
    """Write a dataset, distributing rows round-robin across files so that groups span tasks."""
    path = Path(dataset_path(data_dir, name))
    path.mkdir()
    for part in range(num_files):
        pq.write_table(
            make_arrow_table(name, rows[part::num_files]), path / f"{part}.parquet"
        )


def corrupt_text(text, rng, alphabet):
    """Randomly truncate ``text``, or delete, replace or insert one character."""
    pos = rng.randrange(len(text) + 1)
    prefix, char = text[:pos], rng.choice(alphabet)
    return rng.choice(
        [
            prefix,
            prefix + text[pos + 1 :],
            prefix + char + text[pos + 1 :],
            prefix + char + text[pos:],
        ]
    )


def read_job_output(spark, output_dir, name):
    """Read a job's output: a versioned table for keyed tables and state, else plain Parquet."""
    table = VersionedTable(spark, f"{output_dir}/{name}")
    return (
        table.read() if table.exists() else spark.read.parquet(f"{output_dir}/{name}")
    )


def read_report_lines(spark, output_dir):
    return spark.read.text(f"{output_dir}/report")

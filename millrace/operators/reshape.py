"""Operators that reshape a DataFrame without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    posexplode,
    raise_error,
    replace,
    sequence,
    when,
)

from millrace.functions.columns import as_column, quote_identifiers


def _columns_except(df: DataFrame, name: str) -> list[str]:
    return quote_identifiers(column for column in df.columns if column != name)


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression, such as a parse, only once.

    The optimizer inlines a regular column's expression into every filter that references it. It
    cannot inline a generator's output.
    """
    return df.withColumn(name, explode(F.array(value)))


def map_to_rows(
    df: DataFrame, column: str, key: str = "key", value: str = "value"
) -> DataFrame:
    """Explode a map into one row per entry. An empty or null map yields one row with a null key."""
    entries = explode_outer(as_column(column)).alias(key, value)
    return df.select(*_columns_except(df, column), entries)


def have_equal_lengths(arrays: Sequence[Column]) -> Column:
    """Return whether all non-null arrays have the same length."""
    lengths = F.array(*map(array_size, arrays))
    return array_min(lengths).eqNullSafe(array_max(lengths))


def arrays_to_rows(
    df: DataFrame, column: str, position: str | None = None
) -> DataFrame:
    """Explode a struct of parallel arrays into rows, with an optional 1-based ``position`` column.

    A null array yields a column of nulls. Mismatched lengths fail the query, because padding would
    hide misaligned values.
    """
    fields = df.schema[column].dataType.fields
    arrays = [as_column(column)[field.name] for field in fields]
    zipped = arrays_zip(
        *[
            coalesce(array, F.array()).alias(field.name)
            for array, field in zip(arrays, fields)
        ]
    )
    validated = when(have_equal_lengths(arrays), zipped).otherwise(
        raise_error(f"the arrays of {column} differ in length")
    )
    other_columns = _columns_except(df, column)
    exploded = df.select(
        *other_columns, posexplode(validated).alias("_offset", "_entry")
    )
    position_columns = [(col("_offset") + 1).alias(position)] if position else []
    return exploded.select(*other_columns, *position_columns, "_entry.*")


def unpack_outputs(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace a struct or map column with one column per field or key in ``names``."""
    record = as_column(column)
    return df.select(
        *_columns_except(df, column), *[record[name].alias(name) for name in names]
    )


def select_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select ``id_columns``, then ``measures`` cast to double. Missing measure columns are null."""
    existing_columns = set(df.columns)
    return df.select(
        *quote_identifiers(id_columns),
        *[
            (as_column(name) if name in existing_columns else lit(None))
            .cast("double")
            .alias(name)
            for name in measures
        ],
    )


def fan_out(
    df: DataFrame,
    count: int,
    templates: Mapping[str, str],
    index_column: str = "item_no",
) -> DataFrame:
    """Repeat each row ``count`` times, with a 0-based index in ``index_column``.

    Each template becomes a string column, with every ``{}`` replaced by the index.
    """
    if count < 0:
        raise ValueError("count must not be negative")
    indices = F.slice(sequence(lit(0), lit(count)), 1, count)
    index_str = as_column(index_column).cast("string")
    return df.withColumn(index_column, explode(indices)).withColumns(
        {
            name: replace(lit(text), lit("{}"), index_str)
            for name, text in templates.items()
        }
    )

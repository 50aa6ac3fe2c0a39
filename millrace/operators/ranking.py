"""Top-N selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import as_column, quote_identifiers


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    group, regardless of group size.
    """
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        *map(as_column, order)
    )
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        as_column(rank_col) <= n
    )


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order`` values."""
    descending = [as_column(name).desc() for name in order]
    return top_n_per_group(df, keys, descending, 1, "_place").drop("_place")


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1 in a leading ``row_no`` column."""
    sort_cols = [as_column(name) for name in order]
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(n).select(row_number.alias("row_no"), "*")

"""Skew-tolerant lookup joins for large inputs that may have hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.columns import quote_identifiers


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    stored: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` so that a hot key in ``df`` is spread over many tasks.

    Spark broadcasts ``lookup_df`` only if it is small enough. Otherwise, adaptive query execution
    splits skewed partitions, but only when both sides come directly from a shuffle. Rebalancing
    ``lookup_df`` ensures this even if it was just grouped by ``keys``. Set ``stored`` to skip the
    rebalance for a table read from files.
    """
    joined = df.join(
        lookup_df if stored else lookup_df.hint("rebalance"), list(keys), how
    )
    return joined.select(*quote_identifiers(dict.fromkeys(df.columns + joined.columns)))

"""Sum aggregations with explicit handling of null amounts and empty input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error

from millrace.functions.columns import as_column, quote_identifiers


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(as_column(amount)), lit(0))


def total_value(
    df: DataFrame, amount: str, by: Sequence[str] = (), name: str = "total_value"
) -> DataFrame:
    """Sum ``amount``, overall or for each ``by`` group. A null amount fails the query."""
    validated_amount = coalesce(as_column(amount), raise_error(f"{amount} is null"))
    return df.groupBy(*quote_identifiers(by)).agg(
        sum_or_zero(validated_amount).alias(name)
    )

"""Helpers for naming columns and structuring expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform


def quote_identifier(name: str) -> str:
    """Quote ``name`` so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each identifier in ``names``."""
    return [quote_identifier(name) for name in names]


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas.
    """
    return transform(array(value), lambda x: func(x))[0]


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")

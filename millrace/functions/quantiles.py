"""Approximate quantiles from mergeable sketches whose size does not scale with group size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 1000


def named_quantiles(value: Column | str) -> list[Column]:
    """Return aggregates for the ``QUANTILES`` of ``value``. Each estimate is an observed value."""
    estimates = percentile_approx(value, list(QUANTILES.values()), _ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]

"""Apply user-defined transformations to a DataFrame in sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Step = Callable[[DataFrame], DataFrame]


def apply_steps(df: DataFrame, *steps: Step) -> DataFrame:
    """Chain ``steps`` in order, building a single lazy plan."""
    for step in steps:
        df = df.transform(step)
    return df


def pandas_step(
    func: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> Step:
    """Create a step that applies ``func`` to each pandas batch, producing rows of ``schema``."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, batches)

    return lambda df: df.mapInPandas(map_batches, schema)


def arrow_step(
    func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str
) -> Step:
    """Like ``pandas_step``, but on Arrow batches, which preserve nulls and 64-bit integers."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, batches)

    return lambda df: df.mapInArrow(map_batches, schema)

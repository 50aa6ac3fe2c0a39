"""Fetch a text body of unknown size for each row without exhausting task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

Row = dict[str, Any]

# Flush a task's output buffer once its row count or size, including bodies, reaches these limits.
_BATCH_ROWS = 10_000
_BATCH_BYTES = 2 * 2**20
# Rows are several times larger as Python objects, so convert only this many bytes at a time.
_SLICE_BYTES = 2**18

# Session settings that also keep input batches small when rows are wide.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve ``batch`` until each slice fits ``_SLICE_BYTES`` or is one row, preserving order."""
    if len(batch) <= 1 or batch.nbytes <= _SLICE_BYTES:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])


def with_bodies(
    df: DataFrame,
    fetch_bodies: Callable[[Iterator[Row]], Iterator[Row]],
    added_schema: pa.Schema,
) -> DataFrame:
    """Add the columns in ``added_schema``, which must include ``body``.

    ``fetch_bodies`` takes a partition's rows and yields them, in any order, with those columns set.
    """
    output_schema = StructType([*df.schema, *from_arrow_schema(added_schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0

        def iter_rows() -> Iterator[Row]:
            nonlocal buffered_bytes
            for batch in batches:
                for batch_slice in _split_batch(batch):
                    buffered_bytes += batch_slice.nbytes
                    yield from batch_slice.to_pylist()

        for row in fetch_bodies(iter_rows()):
            buffer.append(row)
            buffered_bytes += len(row["body"] or "")
            if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(fetch_partition, output_schema)

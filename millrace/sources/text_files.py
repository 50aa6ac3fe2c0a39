"""List and read text files on the executors, regardless of file count, name or size.

Spark's built-in listing skips names that start with a dot or an underscore, fails on colons, and
holds the whole tree on the driver. Its line reader drops byte order marks and cannot number lines.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lead,
    lit,
    make_valid_utf8,
    sequence,
    substr,
)

from millrace.session import materialize
from millrace.sources.bodies import Row, with_bodies
from millrace.sources.folders import Folder, repartition_by_size

BLOCK_BYTES = 4 * 2**20
_MAX_CHUNK_BYTES = 2**29


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """List the ``location``, ``size`` and relative ``file_path`` of each file at or under ``root``.

    The traversal is breadth-first, with each directory level listed in parallel.
    """
    filesystem, base_path = Folder(spark, root).arrow_store()
    root_info = filesystem.get_file_info(base_path)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(root)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dir_path in batch["location"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(dir_path, allow_not_found=True)
                )
                entries = [
                    e for e in entries if e.is_file or e.type == fs.FileType.Directory
                ]
                locations = pa.array([entry.path for entry in entries], pa.string())
                sizes = pa.array(
                    [e.size if e.is_file else None for e in entries], pa.int64()
                )
                yield pa.record_batch({"location": locations, "size": sizes})

    root_size = (
        lit(root_info.size if root_info.is_file else None).cast("bigint").alias("size")
    )
    level_dfs = [
        spark.range(1, numPartitions=1).select(
            lit(base_path).alias("location"), root_size
        )
    ]
    while num_dirs := (dirs_df := level_dfs[-1].filter("size IS NULL")).count():
        repartitioned_df = dirs_df.repartition(
            min(num_dirs, spark.sparkContext.defaultParallelism)
        )
        level_dfs.append(
            materialize(
                repartitioned_df.mapInArrow(
                    list_children, "location string, size bigint"
                )
            )
        )
    parent_dir = (
        posixpath.dirname(base_path) if root_info.is_file else base_path
    ).rstrip("/")
    files_df = reduce(DataFrame.union, level_dfs).filter("size IS NOT NULL")
    return files_df.withColumn(
        "file_path", substr("location", lit(len(parent_dir) + 2))
    )


def _find_split_offsets(
    files_df: DataFrame, filesystem: fs.FileSystem, quoted: bool, block_bytes: int
) -> DataFrame:
    """Return the offset after each full block's last line ending, with the cumulative line count.

    A task cannot know whether its block starts inside quotes, so it computes both cases. The
    parity of the quote count in the preceding blocks then selects the correct one.
    """

    def scan_block(location: str, start: int) -> dict:
        with filesystem.open_input_file(location) as file:
            data = np.frombuffer(file.read_at(block_bytes, start), np.uint8)
        quotes = np.flatnonzero((data == ord('"')) & quoted)
        newlines = np.flatnonzero(data == 10)
        line_ends_by_case = [
            newlines[np.searchsorted(quotes, newlines) % 2 == in_quotes]
            for in_quotes in (0, 1)
        ]
        cases = [
            {"lines": len(ends), "end": start + ends[-1] + 1 if len(ends) else None}
            for ends in line_ends_by_case
        ]
        return {"quotes": len(quotes), "cases": cases}

    @arrow_udf("quotes bigint, cases array<struct<lines: bigint, end: bigint>>")
    def scan_blocks(locations: pa.Array, starts: pa.Array) -> pa.Array:
        case_type = pa.struct({"lines": pa.int64(), "end": pa.int64()})
        results = map(scan_block, locations.to_pylist(), starts.to_pylist())
        return pa.array(
            results, pa.struct({"quotes": pa.int64(), "cases": pa.list_(case_type)})
        )

    max_start = greatest(col("size") - block_bytes, lit(0))
    block_starts = explode(sequence(lit(0), max_start, lit(block_bytes)))
    blocks_df = repartition_by_size(
        files_df.filter(max_start > 0).withColumn("block", block_starts),
        lit(block_bytes),
    )
    scanned_df = blocks_df.withColumn("seen", scan_blocks("location", "block"))
    cumulative_window = Window.partitionBy("location").orderBy("block")
    quote_parity = (
        F.sum("seen.quotes").over(cumulative_window) - col("seen.quotes")
    ) % 2
    resolved_df = scanned_df.withColumn(
        "case", get("seen.cases", quote_parity.cast("int"))
    )
    cumulative_lines = F.sum("case.lines").over(cumulative_window).alias("lines")
    return resolved_df.select(*files_df.columns, "case.end", cumulative_lines).dropna(
        subset="end"
    )


def read_file_chunks(
    files_df: DataFrame, root: str, quoted: bool = False, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files as chunks with ``file_path``, ``lines_before`` and a binary ``body``.

    Chunks preserve the file's exact bytes and are split after a line feed roughly every
    ``block_bytes``. If ``quoted`` is set, line feeds inside double quotes do not end a line.
    """
    filesystem, _ = Folder(files_df.sparkSession, root).arrow_store()

    def read_chunks(chunks: Iterator[Row]) -> Iterator[Row]:
        for chunk in chunks:
            if chunk["length"] > _MAX_CHUNK_BYTES:
                raise ValueError(
                    f"{chunk['file_path']} has a line of over {_MAX_CHUNK_BYTES} bytes"
                )
            with filesystem.open_input_file(chunk["location"]) as file:
                yield chunk | {"body": file.read_at(chunk["length"], chunk["start"])}

    offsets_df = files_df.withColumns({"start": lit(0), "lines_before": lit(0)})
    offsets_df = offsets_df.union(
        _find_split_offsets(files_df, filesystem, quoted, block_bytes)
    )
    next_start = lead("start").over(Window.partitionBy("location").orderBy("start"))
    chunks_df = materialize(
        offsets_df.withColumn("length", coalesce(next_start, "size") - col("start"))
    )
    repartitioned_df = repartition_by_size(
        chunks_df.filter("length > 0"), col("length")
    )
    bodies_df = with_bodies(
        repartitioned_df, read_chunks, pa.schema({"body": pa.binary()})
    )
    return bodies_df.select("file_path", "lines_before", "body")


def read_text_chunks(
    spark: SparkSession, root: str, suffix: str = "", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read every file under ``root`` whose name ends in ``suffix`` as UTF-8 text chunks."""
    files_df = list_files_recursive(spark, root).filter(
        col("file_path").endswith(suffix)
    )
    chunks_df = read_file_chunks(files_df, root, block_bytes=block_bytes)
    return chunks_df.withColumn("body", make_valid_utf8(col("body").cast("string")))

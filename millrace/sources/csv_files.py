"""Bulk load CSV files of any size using the ``parse_csv`` grammar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    lit,
    raise_error,
    validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.strict_csv import parse_csv
from millrace.operators.reshape import with_computed_once
from millrace.sources.text_files import (
    BLOCK_BYTES,
    list_files_recursive,
    read_file_chunks,
)

# Success markers, temporary files and checksums written alongside the data files.
_METADATA_FILE_PATTERN = r"(?:\A|/)(?:_SUCCESS\z|_temporary/|\.[^/]*\.crc\z)"


def parse_csv_files(
    spark: SparkSession, path: str, schema: StructType, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``file_path`` and the ``parse_csv`` result for each chunk of the files at ``path``.

    Files are split at record boundaries about every ``block_bytes`` and parsed in parallel.
    ``bad_record_no`` is relative to the start of the file. Invalid UTF-8 fails the query.
    """
    files_df = list_files_recursive(spark, path).filter(
        ~col("file_path").rlike(_METADATA_FILE_PATTERN)
    )
    chunks_df = read_file_chunks(files_df, path, quoted=True, block_bytes=block_bytes)
    # Only a file's first chunk has a header, so prepend an empty one to the others.
    header = when(col("lines_before") > 0, "\n").otherwise("")
    csv_text = concat(header, validate_utf8(col("body").cast("string")))
    record_no = col("_parsed.bad_record_no") + greatest(col("lines_before") - 1, lit(0))
    return with_computed_once(chunks_df, "_parsed", parse_csv(csv_text, schema)).select(
        "file_path",
        "_parsed.records",
        "_parsed.problem",
        record_no.alias("bad_record_no"),
    )


def load_csv(
    spark: SparkSession, path: str, schema: StructType, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a CSV file or directory into ``schema`` by position, failing on any malformed record.

    Each file must have a header. An empty field is null if unquoted and an empty string if quoted.
    """
    error_location = concat(lit("at record "), "bad_record_no")
    error = raise_error(
        concat_ws(" ", "problem", lit("in"), "file_path", error_location)
    )
    records = when(col("problem").isNull(), col("records")).otherwise(error)
    return parse_csv_files(spark, path, schema, block_bytes).select(inline(records))

"""Write downloaded text to a landing directory, byte for byte, and read it back."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, sha2

from millrace.sources.bodies import Row, with_bodies
from millrace.sources.folders import Folder, repartition_by_size


def _to_path_or_uri(uri: str) -> str:
    """Convert a local URI to a plain path that any program can open; leave other URIs unchanged."""
    return uri.removeprefix("file:")


def land_files(files_df: DataFrame, folder: str, file_name_col: Column) -> DataFrame:
    """Write each row's ``body`` as UTF-8 to ``<folder>/<file_name_col>``, overwriting if present.

    Replaces ``body`` with ``size_bytes``, ``sha256`` and ``landed_path``. No file is written for a
    null body. Executors write the files when the result is evaluated. Each file is moved into place
    only once complete, so failed or retried tasks are safe. Spark's text writer is unsuitable
    because it chooses the file names and appends a newline.
    """
    landing_dir = Folder(files_df.sparkSession, folder).create()
    root_uri, (filesystem, base_path) = landing_dir.uri(), landing_dir.arrow_store()

    def write_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        created_dirs = set()

        def write_file(file_name: str, body: str | None) -> str | None:
            if body is None:
                return None
            if ".." in file_name.split("/"):
                raise ValueError(f"{file_name!r} would leave the landing folder")
            target_path = f"{base_path}/{file_name}"
            parent_dir = posixpath.dirname(target_path)
            if parent_dir not in created_dirs:
                filesystem.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.encode())
            filesystem.move(temp_path, target_path)
            return f"{_to_path_or_uri(root_uri)}/{file_name}"

        for file_names, bodies in batches:
            yield pa.array(
                map(write_file, file_names.to_pylist(), bodies.to_pylist()), pa.string()
            )

    write_udf = arrow_udf(write_batches, "string").asNondeterministic()
    return files_df.withColumns(
        {
            "size_bytes": octet_length("body").cast("bigint"),
            "sha256": sha2("body", 256),
            "landed_path": write_udf(file_name_col, "body"),
        }
    ).drop("body")


def read_landed_files(landed_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with the contents of each file that ``land_files`` wrote to ``folder``.

    Executors open the files directly by path, which avoids listing millions of files on one node.
    """
    landing_dir = Folder(landed_df.sparkSession, folder)
    root_uri, (filesystem, base_path) = landing_dir.uri(), landing_dir.arrow_store()

    def read_files(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            path = base_path + row["landed_path"].removeprefix(
                _to_path_or_uri(root_uri)
            )
            with filesystem.open_input_stream(path, compression=None) as stream:
                yield row | {"body": stream.read().decode()}

    files_df = repartition_by_size(
        landed_df.dropna(subset="landed_path"), col("size_bytes")
    )
    return with_bodies(files_df, read_files, pa.schema({"body": pa.string()}))

"""Directory and small-file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}

_BYTES_PER_TASK = 128 * 2**20


def repartition_by_size(df: DataFrame, size_bytes: Column) -> DataFrame:
    """Repartition ``df`` by total read size, where each row represents ``size_bytes`` of input."""
    num_rows, total_bytes = df.agg(count("*"), F.sum(size_bytes)).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_rows, max(cores, total_bytes // _BYTES_PER_TASK)))
        if num_rows
        else df
    )


class Folder:
    """A directory accessed through Hadoop, using the session's URI schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, valid on every node."""
        return self._files.makeQualified(self._path_class(self.path)).toString()

    def arrow_store(self) -> tuple[fs.FileSystem, str]:
        """Return a PyArrow file system for Python workers and the directory's path within it."""
        scheme, _, location = self.uri().partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), os.path.normpath(location)
        return fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name``, exists."""
        return self._files.exists(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. ``new_name`` must not exist yet."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a temporary name hidden from readers, and delete anything left there on exit."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        try:
            yield temp_name
        finally:
            self._files.delete(self._child(temp_name), True)

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path_class(self.path))
        return self

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not exist yet."""
        with self.draft() as temp_name:
            stream = self._files.create(self._child(temp_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.move(temp_name, name)

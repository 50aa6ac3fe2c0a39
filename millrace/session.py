"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Settings that must be configured before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs more than planning small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless the cluster or the caller overrides them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers let a task skip the sort when it writes only a few partitions.
    MAX_FILE_WRITERS_SETTING: "4",
    # Split skewed join partitions even if that adds a shuffle.
    FORCE_SKEW_JOIN_SETTING: "true",
    # Spark otherwise rejects the nanosecond timestamps that pandas writes.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("millrace")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is very large without statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to the shared directory, so it survives executor loss.

    Using Parquet instead of ``checkpoint()`` enables column pruning and lets Spark plan joins from
    actual sizes. A checkpoint keeps its inherited size estimate, which grows across iterative
    joins until query planning stalls.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, "intermediate")
    _intermediate_paths.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created within this context.

    DataFrames that read them must not be used afterwards.
    """
    created_paths: list[str] = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in created_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )

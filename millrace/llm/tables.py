"""Reading the corpus tables, and running jobs of several steps."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from millrace.functions.columns import quote_identifiers
from millrace.session import (
    FORCE_SKEW_JOIN_SETTING,
    estimate_size_bytes,
    new_work_folder,
    session_settings,
    temporary_intermediates,
)
from millrace.sources.datasets import dataset_path

_STEP_SETTINGS = {
    FORCE_SKEW_JOIN_SETTING: "true",
    # Once a step's result is stored, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_BYTES_PER_CORE = 4 * 2**20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a data folder."""
    return spark.read.parquet(dataset_path(data_dir, name))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Deal out an input that is too small for its files to keep every core busy."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_size_bytes(rows) < cores * _BYTES_PER_CORE
        else rows
    )


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``job`` when it is called and keep its result, alone, in the shared folder.

    The job's first argument is a DataFrame. Its intermediates and shuffle files are removed.
    """

    @functools.wraps(job)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = new_work_folder(spark, job.__name__.strip("_"))
        with temporary_intermediates(spark), session_settings(spark, _STEP_SETTINGS):
            result = job(rows, *args, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def hint_shuffle_hash(side: DataFrame) -> DataFrame:
    """Mark the narrow side of a join whose rows grow in number with the corpus.

    It is shuffled at every size, never broadcast. Joining by hash spares the wide side a sort.
    """
    return side.hint("shuffle_hash")


def with_struct_fields(rows: DataFrame, record: Column, names: list[str]) -> DataFrame:
    """Add the fields ``names`` of a struct as columns, replacing columns of the same names."""
    return rows.withColumns({name: record[name] for name in names})


def filter_documents(
    docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: Column
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose ``verdict`` holds once ``judge`` has seen the text."""
    others = struct(*quote_identifiers(name for name in docs.columns if name != "text"))
    kept = judge(docs.select("text", others.alias("others"))).filter(verdict)
    return kept.select("text", "others.*").select(*quote_identifiers(docs.columns))


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """The ``most`` rows whose ``key`` hashes lowest. Only about twice as many are ever sorted."""
    draw = pmod(xxhash64(key), lit(2**52)) / 2**52
    share = (2 * most + 100) / max(rows.count(), 1)
    return rows.filter(draw < share).orderBy(draw).limit(most)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, column: str, most: int
) -> DataFrame:
    """Up to ``most`` documents with a boolean ``label``, taken from the 0/1 ``column`` of labels.

    Null labels are ignored, and a document labelled both ways counts as 0.
    """
    known = labels.filter(col("doc_id").isNotNull() & labels[column].isNotNull())
    verdicts = known.groupBy("doc_id").agg(
        (F.min(labels[column].cast("int")) > 0).alias("label")
    )
    chosen = bounded_sample(verdicts, col("doc_id"), most)
    found = docs.drop("label").join(broadcast(chosen), "doc_id")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return found.dropDuplicates(["doc_id"]).repartition(cores)

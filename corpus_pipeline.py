"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage
except the last returns the retained rows and preserves the input columns, regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.llm.bpe import Vocabulary, encode_documents
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.language_id import identify_languages, train_language_model
from millrace.llm.packing import pack_documents
from millrace.llm.quality_rules import apply_quality_rules, learn_quality_rules
from millrace.llm.suffix_dedup import remove_repeats
from millrace.llm.tables import filter_documents, load_table, stored_result
from millrace.session import materialize

MIN_LANGUAGE_SCORE = 0.5
# Minimum duplicate passage length. Fifty words of typical text exceed this.
REPEAT_BYTES = 200


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with a language score below ``MIN_LANGUAGE_SCORE``.

    Null and empty texts are dropped. Each row is scored independently on its full text, even if its
    ``lang`` is null. If no row has both a ``lang`` and letters to train on, all rows are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    is_identified = col("score") >= MIN_LANGUAGE_SCORE
    return filter_documents(
        docs, lambda texts: identify_languages(texts, model), is_identified
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or rejected by rules learned from the labels.

    Null and empty texts count as short. Each row is evaluated independently on its full text,
    regardless of its id. Without labels, only short and repetitive documents are dropped.
    """
    rules = learn_quality_rules(docs, load_table(spark, sf_dir, "labels"))
    return filter_documents(
        docs, lambda texts: apply_quality_rules(texts, rules), col("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with no
    words and rows with a null id never match. Rows that share an id belong to one cluster, which
    keeps the text that sorts first.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicate passage, and drop documents this leaves empty.

    Null, empty and short texts are unchanged. Repeated rows count as duplicates of each other,
    regardless of their ids.
    """
    return remove_repeats(docs, length=REPEAT_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's BPE tokens to positions in the training sequences.

    Very long texts are split into chunks. A null or empty text gets an empty chunk with no
    sequence. Duplicate rows and null ids are packed normally. Ties in size are broken by id.
    """
    return pack_documents(encode_documents(docs, Vocabulary.load()))


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


@stored_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    return _apply_stages(load_table(spark, sf_dir, "documents"), sf_dir)

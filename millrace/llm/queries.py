"""Queries that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from millrace.llm.bpe import Vocabulary, encode_documents, round_trip
from millrace.llm.cotraining import score_quality
from millrace.llm.embedding_dedup import embedding_components
from millrace.llm.jaccard_join import jaccard_components
from millrace.llm.language_id import identify_languages, train_language_model
from millrace.llm.licenses import scan_licenses, train_license_model
from millrace.llm.lm_scoring import score_documents, train_recurrent_model
from millrace.llm.packing import pack_documents, pack_tokens
from millrace.llm.quality_rules import apply_quality_rules, learn_quality_rules
from millrace.llm.suffix_dedup import (
    find_repeats,
    kept_bytes,
    count_removed_bytes,
    count_repeated_words,
)
from millrace.llm.tables import load_table


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` falls into ``fold``. Null ids are never held out."""
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = load_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, along with the matching paragraphs."""
    docs = load_table(spark, data_dir, "documents")
    scanned = scan_licenses(docs, train_license_model(docs))
    return scanned.select("doc_id", "license", "licenses", "license_findings")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 400-byte substring and return a digest of the remaining text.

    Also counts duplicate passages of over 50 words, including those too short to be removed.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    repeats = find_repeats(docs, 400, passage_words=51)
    text = col("text")
    spans = col("removed_spans")
    passages = col("repeated_passages")
    return repeats.select(
        "doc_id",
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        count_removed_bytes(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(kept_bytes(text, spans), 256).alias("kept_sha256"),
        count_repeated_words(passages).alias("n_passage_words"),
        size(passages).cast("long").alias("n_passages"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rule and a decision list learned from the labels."""
    docs = load_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, load_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a recurrent language model trained on a 6/7 split."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    scored = score_documents(docs, train_recurrent_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out, *scored.columns[1:])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both outputs."""
    return round_trip(
        load_table(spark, data_dir, "documents"), Vocabulary.load()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents with classifiers co-trained on text and metadata."""
    docs = load_table(spark, data_dir, "documents")
    return score_quality(docs, load_table(spark, data_dir, "labels"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label that have a cosine similarity of at least 0.98."""
    return embedding_components(
        load_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the BPE tokens of all documents into sequences of 512 to 4,096 tokens."""
    docs = load_table(spark, data_dir, "documents")
    return pack_documents(encode_documents(docs, Vocabulary.load()))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packed, padded token sequences with an end-of-text token after each document."""
    vocabulary = Vocabulary.load()
    eos_id = vocabulary.specials[b"<|endoftext|>"]
    encoded = encode_documents(load_table(spark, data_dir, "documents"), vocabulary)
    return pack_tokens(
        encoded.withColumn("token_ids", array_append("token_ids", eos_id)), eos_id
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents and their spans, training on an 80% split."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "lang_spans")

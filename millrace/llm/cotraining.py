"""A quality classifier co-trained on two views of a document (Blum and Mitchell, 1998).

One logistic regression uses only text features, the other only page metadata. In each round both
score new unlabelled documents, and each is retrained with the other's high-confidence
pseudo-labels. A held-out labelled set is used to calibrate the views and fit the ensemble weights.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, log2, pmod, rint, tanh
from pyspark.sql.types import NumericType

from millrace.functions.columns import as_column
from millrace.llm.arrays import (
    run_start_mask,
    list_array,
    sizes_to_segment_ids,
    sorted_distinct,
    unpack_lists,
)
from millrace.llm.learning import fit_logistic, linear
from millrace.llm.tables import (
    bounded_sample,
    labelled_sample,
    hint_shuffle_hash,
    repartition_small_input,
    stored_result,
)
from millrace.llm.text import BLANKS, Words, text_bytes, make_text_udf
from millrace.session import materialize

# Character classes whose frequencies are style features. All other bytes form one extra class.
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    BLANKS.replace(b"\n", b""),
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&@^~=+_",
    b"|<>{}[]\\/",
)

_WORD_BUCKETS = 64
_METADATA_BUCKETS = 256
_STYLE_FEATURES = len(CHARACTER_CLASSES) + 6
_CONTENT_FEATURES = _STYLE_FEATURES + _WORD_BUCKETS


def _content_features(texts: pa.Array) -> pa.ListArray:
    """Extract character-class, length, repetition and hashed word frequency features."""

    def sqrt_frequencies(
        row_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_idx = row_ids * num_bins + bins
        counts = np.bincount(flat_idx, minlength=len(texts) * num_bins).reshape(
            -1, num_bins
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    data, offsets = text_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES, start=1):
        byte_to_class[list(chars)] = class_id
    words = Words(texts)
    word_counts = np.diff(words.offsets)
    row_ids = sizes_to_segment_ids(word_counts)
    safe_counts = np.maximum(word_counts, 1)
    row_word_keys = row_ids << 32 | words.codes
    features = np.column_stack(
        [
            sqrt_frequencies(
                sizes_to_segment_ids(np.diff(offsets)),
                byte_to_class.take(data),
                len(CHARACTER_CLASSES) + 1,
            ),
            np.log1p(word_counts) / 10,
            20 / (20 + word_counts),
            np.log1p(np.diff(offsets) / safe_counts) / 3,
            np.bincount(sorted_distinct(row_word_keys) >> 32, minlength=len(texts))
            / safe_counts,
            np.bincount(row_ids[~run_start_mask(row_word_keys)], minlength=len(texts))
            / safe_counts,
            sqrt_frequencies(
                row_ids, (words.hashes() % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
            ),
        ]
    )
    return list_array(
        np.arange(len(texts) + 1) * _CONTENT_FEATURES, features.astype("f").ravel()
    )


def _metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket. Numeric values are first binned on a log2 scale."""

    def hash_bucket(name: str) -> Column:
        value = as_column(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        return pmod(F.hash(lit(name), value), lit(_METADATA_BUCKETS))

    return array(*map(hash_bucket, columns)).cast("array<int>")


def _content_matrix(lists: pa.ListArray) -> np.ndarray:
    return unpack_lists(lists)[0].reshape(-1, _CONTENT_FEATURES)


def _metadata_matrix(lists: pa.ListArray) -> np.ndarray:
    buckets, offsets = unpack_lists(lists)
    matrix = np.zeros((len(lists), _METADATA_BUCKETS), np.float32)
    matrix[sizes_to_segment_ids(np.diff(offsets)), buckets] = 1
    return matrix


# Maps each view to its feature matrix builder and per-feature ridge penalty.
_VIEWS = {
    "content": (
        _content_matrix,
        np.repeat([0.01, 1.0], [_STYLE_FEATURES, _WORD_BUCKETS]),
    ),
    "metadata": (_metadata_matrix, 1.0),
}


def _labels(examples: pa.Table) -> np.ndarray:
    return examples["label"].to_numpy()


def _has_both_classes(examples: pa.Table) -> bool:
    return len(examples["label"].unique()) == 2


@dataclass(frozen=True)
class _View:
    """A calibrated classifier on one view's feature column."""

    name: str
    weights: np.ndarray

    @classmethod
    def fit(cls, name: str, training: pa.Table, calibration: pa.Table) -> _View:
        """Fit the classifier, then apply Platt scaling if ``calibration`` has both classes."""
        to_matrix, penalty = _VIEWS[name]
        weights = fit_logistic(
            to_matrix(training[name].combine_chunks()), _labels(training), penalty
        )
        if _has_both_classes(calibration):
            logits = linear(to_matrix(calibration[name].combine_chunks()), weights)
            slope, intercept = fit_logistic(logits[:, None], _labels(calibration))
            weights *= slope
            weights[-1] += intercept
        return cls(name, weights)

    def logits(self, lists: pa.ListArray) -> np.ndarray:
        to_matrix, _ = _VIEWS[self.name]
        return linear(to_matrix(lists), self.weights)

    def logit_column(self) -> Column:
        @arrow_udf("double")
        def logits(lists: pa.Array) -> pa.Array:
            return pa.array(self.logits(lists))

        return logits(self.name)


def _sample_pseudo_labels(
    unlabelled: DataFrame, views: list[_View], confidence: float, max_rows: int
) -> list[pa.Table]:
    """For each view, sample the documents that the other view labels with high confidence."""
    samples = []
    for other_view in reversed(views):
        logit = other_view.logit_column()
        confident = unlabelled.filter(
            F.abs(logit) >= float(np.log(confidence / (1 - confidence)))
        )
        pseudo_labelled = confident.select(
            "doc_id", *_VIEWS, (logit > 0).alias("label")
        )
        samples.append(
            bounded_sample(pseudo_labelled, col("doc_id"), max_rows).toArrow()
        )
    return samples


def _fit_ensemble_weights(views: list[_View], calibration: pa.Table) -> np.ndarray:
    """Fit weights for the views' logits, falling back to equal weights if a class is missing."""
    if not _has_both_classes(calibration):
        return np.array([0.5, 0.5, 0.0])
    logits = [view.logits(calibration[view.name].combine_chunks()) for view in views]
    return fit_logistic(np.column_stack(logits), _labels(calibration))


@stored_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    rounds: int = 2,
    confidence: float = 0.95,
    max_examples: int = 12_000,
    lessons_per_round: int = 2000,
) -> DataFrame:
    """Return ``(doc_id, content_score, metadata_score, score, kept)`` for every row of ``docs``.

    Scores estimate the probability that ``quality`` is 1 in ``labels(doc_id, quality)``, and
    ``kept`` is ``score >= 0.5``. Up to ``max_examples`` labelled documents are sampled, with a
    quarter held out for calibration. Unlabelled documents are split across the rounds. Each round
    adds to a view's training set up to ``lessons_per_round`` pseudo-labels that the other view
    predicts with a probability of at least ``confidence``.

    Null text is treated as empty, and a null in ``metadata`` as its own category. Without labels
    every score is 0.5. Rows are scored independently, even if their ids are null or duplicated.
    Other columns are ignored.
    """
    content = make_text_udf(_content_features, "array<float>", 2**20)(col("text"))
    features = repartition_small_input(docs).select(
        "doc_id",
        content.alias("content"),
        _metadata_features(docs, metadata).alias("metadata"),
    )
    features = materialize(features)
    examples = labelled_sample(features, labels, "quality", max_examples).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    held_out = np.arange(len(examples)) % 4 == 3
    calibration, train_sets = examples.filter(held_out), [
        examples.filter(~held_out)
    ] * len(_VIEWS)
    views = [
        _View.fit(name, rows, calibration) for name, rows in zip(_VIEWS, train_sets)
    ]

    labelled_ids = labels.dropna(subset="quality").select("doc_id")
    unlabelled = materialize(
        features.join(hint_shuffle_hash(labelled_ids), "doc_id", "anti")
    )
    for round_idx in range(rounds):
        pool = unlabelled.filter(pmod(F.hash("doc_id"), lit(rounds)) == round_idx)
        pseudo_labels = _sample_pseudo_labels(
            pool, views, confidence, lessons_per_round
        )
        train_sets = [
            pa.concat_tables([rows, new_rows.cast(rows.schema)])
            for rows, new_rows in zip(train_sets, pseudo_labels)
        ]
        views = [
            _View.fit(name, rows, calibration) for name, rows in zip(_VIEWS, train_sets)
        ]

    *weights, intercept = _fit_ensemble_weights(views, calibration).tolist()
    logits = {f"{view.name}_score": view.logit_column() for view in views}
    logits["score"] = (
        sum(w * logit for w, logit in zip(weights, logits.values())) + intercept
    )
    scores = [
        (0.5 + 0.5 * tanh(logit / 2)).alias(name) for name, logit in logits.items()
    ]
    return features.select("doc_id", *scores).withColumn("kept", col("score") >= 0.5)

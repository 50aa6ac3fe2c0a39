"""Paragraph-level licence detection.

A logistic regression on word unigrams and bigrams classifies each paragraph as a licence family or
as unknown. The model is sparse: only n-grams from licence wording have weights. A prediction is
confirmed only if the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
)

from millrace.llm.arrays import (
    block_slices,
    list_array,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    sorted_distinct,
    struct_array,
)
from millrace.llm.learning import Adam, softmax
from millrace.llm.license_templates import NEAR_MISSES, standard_templates
from millrace.llm.tables import bounded_sample, repartition_small_input
from millrace.llm.text import Words, to_binary_array, text_bytes, make_text_udf

UNKNOWN = "unknown"

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_EXAMPLE_BYTES = 4096
_FINDINGS_SCHEMA = (
    "array<struct<start: long, end: long, family: string, probability: double, "
    "similarity: double, confirmed: boolean>>"
)


def _paragraph_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return paragraph offsets: text boundaries, blank lines and line breaks after a sentence."""
    newlines = np.flatnonzero(data == ord("\n"))
    text_starts = offsets[np.searchsorted(offsets, newlines, "right") - 1]
    line_ends = newlines - 1 - (data[newlines - 1] == ord("\r"))
    is_boundary = (line_ends >= text_starts) & np.isin(
        data[np.maximum(line_ends, 0)], list(b".!?\n")
    )
    return sorted_distinct(np.concatenate([offsets, newlines[is_boundary] + 1]))


class _NgramFeatures:
    """A vocabulary mapping the unigrams and bigrams of the given sentences to feature IDs."""

    def __init__(self, sentences: Sequence[str]):
        words = Words(pa.array(sentences), _SEPARATORS)
        self._words = words.vocabulary
        _, bigram_keys = self._pairs(
            words.codes, np.arange(len(words.codes)), words.offsets
        )
        self._bigrams = np.append(sorted_distinct(bigram_keys), np.iinfo(np.int64).max)
        self.unigrams, self.count = (
            len(self._words),
            len(self._words) + len(self._bigrams) - 1,
        )

    def _pairs(
        self, codes: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return the text index and bigram key of each adjacent pair of words in ``positions``."""
        text_ids = sizes_to_segment_ids(np.diff(np.searchsorted(positions, offsets)))
        starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(text_ids) == 0))
        return (
            text_ids[starts],
            codes[starts].astype(np.int64) * len(self._words) + codes[starts + 1],
        )

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature IDs as one flat array, with per-text offsets."""
        words = Words(texts, _SEPARATORS)
        codes = (
            pc.index_in(words.vocabulary, self._words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions = np.flatnonzero(codes >= 0)
        text_ids, bigram_keys = self._pairs(codes[positions], positions, words.offsets)
        bigram_ids = np.searchsorted(self._bigrams, bigram_keys)
        bigram_matches = (text_ids * self.count + self.unigrams + bigram_ids)[
            self._bigrams[bigram_ids] == bigram_keys
        ]
        unigram_matches = (
            sizes_to_segment_ids(np.diff(words.offsets))[positions] * self.count
            + codes[positions]
        )
        matches = sorted_distinct(np.concatenate([unigram_matches, bigram_matches]))
        return matches % self.count, np.searchsorted(
            matches, np.arange(len(texts) + 1) * self.count
        )

    def table(
        self, features: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert the output of ``find`` to a dense multi-hot matrix for a small batch of texts."""
        sizes = offsets[text_ids + 1] - offsets[text_ids]
        matrix = np.zeros((len(text_ids), self.count), np.float32)
        matrix[
            sizes_to_segment_ids(sizes),
            features[concat_ranges(offsets[text_ids], sizes)],
        ] = 1
        return matrix


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated licence classifier and the template features that confirm its predictions.

    ``weights`` is indexed by feature and class, with the intercepts in the last row. Class 0 is
    unknown. ``shares`` holds the fraction of each template (column) that a feature (row) makes up.
    """

    families: list[str]
    grams: _NgramFeatures
    weights: np.ndarray
    shares: np.ndarray
    template_classes: np.ndarray

    def scan(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> pa.ListArray:
        """Return each text's findings: the paragraphs classified as a known licence family."""
        data, offsets = text_bytes(texts)
        paragraph_offsets = _paragraph_offsets(data, offsets)
        features, feature_offsets = self.grams.find(
            to_binary_array(data, paragraph_offsets)
        )
        logits = segment_sums(
            self.weights.take(features, axis=0), feature_offsets, np.float32
        )
        logits += self.weights[-1]
        candidates = np.flatnonzero(logits.argmax(axis=1))
        class_probs = softmax(logits[candidates].astype(float))
        family_ids = class_probs.argmax(axis=1)
        probability = class_probs.max(axis=1)
        similarity = np.zeros(len(candidates))
        for batch in block_slices(len(candidates), 1024):
            coverage = (
                self.grams.table(features, feature_offsets, candidates[batch])
                @ self.shares
            )
            similarity[batch] = (
                coverage * (self.template_classes == family_ids[batch, None])
            ).max(axis=1)
        text_starts = offsets[
            np.searchsorted(offsets, paragraph_offsets[candidates], "right") - 1
        ]
        findings = struct_array(
            start=paragraph_offsets[candidates] - text_starts,
            end=paragraph_offsets[candidates + 1] - text_starts,
            family=pa.array(self.families).take(family_ids),
            probability=probability,
            similarity=similarity.round(5),
            confirmed=(probability >= min_probability)
            & (similarity.round(5) >= min_similarity),
        )
        return list_array(
            np.searchsorted(paragraph_offsets[candidates], offsets), findings
        )


def _sample_background_lines(docs: DataFrame, max_docs: int) -> list[str]:
    """Sample one line from each of up to ``max_docs`` documents as examples of ordinary text."""
    lines = split("text", "\n")
    line = get(lines, pmod(F.hash("doc_id"), size(lines))).alias("line")
    sample = bounded_sample(docs.select("doc_id", line), col("doc_id"), max_docs)
    return sorted(
        row.line
        for row in sample.filter(octet_length("line") <= _EXAMPLE_BYTES).collect()
    )


def _augment_sentence(
    sentence: str, background: Sequence[str], rng: random.Random
) -> str:
    """Apply word dropout if the sentence is long, and randomly prepend background text."""
    words = sentence.split()
    retained_words = [word for word in words if len(words) < 16 or rng.random() > 0.05]
    return " ".join(
        [*rng.choices(background, k=rng.choice([0, 0, 1, 4])), *retained_words]
    )


def _fit_and_calibrate(
    vectorizer: _NgramFeatures, texts: Sequence[str], targets: np.ndarray
) -> np.ndarray:
    """Fit on 80% of the examples and calibrate on the held-out 20%.

    Calibration grid-searches the temperature and unknown-class logit shift that minimize log loss.
    """
    features, offsets = vectorizer.find(pa.array(texts))
    rng = np.random.default_rng(0)
    one_hot = np.eye(targets.max() + 1, dtype=np.float32)[targets]
    holdout_ids, train_ids = np.split(rng.permutation(len(texts)), [len(texts) // 5])
    optimizer = Adam(
        np.zeros((vectorizer.count + 1, one_hot.shape[1]), np.float32), rate=0.05
    )
    for _ in range(600):
        batch = rng.choice(train_ids, 128)
        weights = optimizer.weights
        inputs = vectorizer.table(features, offsets, batch)
        error = (softmax(inputs @ weights[:-1] + weights[-1]) - one_hot[batch]) / len(
            batch
        )
        optimizer.step(
            np.vstack([inputs.T @ error + 1e-4 * weights[:-1], error.sum(axis=0)])
        )

    weights = optimizer.weights
    unknown_mask = np.eye(one_hot.shape[1], dtype=np.float32)[0]
    logits = segment_sums(weights[features], offsets)[holdout_ids] + weights[-1]
    smoothed_targets = 0.995 * one_hot[holdout_ids] + 0.005 / one_hot.shape[1]

    def loss(params: tuple[float, float]) -> float:
        temperature, shift = params
        probs = softmax((logits + shift * unknown_mask) / temperature)
        return -(smoothed_targets * np.log(probs + 1e-300)).sum()

    param_grid = itertools.product(np.geomspace(0.4, 2.5, 9), np.linspace(-3, 3, 13))
    temperature, shift = min(param_grid, key=loss)
    weights[-1] += shift * unknown_mask
    return (weights / temperature).astype(np.float32)


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_examples: int = 4000,
) -> LicenseModel:
    """Train a licence classifier on augmented ``templates``, given as ``(family, text)`` pairs.

    Negative examples are up to ``max_examples`` lines of ``docs`` that resemble no template, plus
    hard negatives that only use licence vocabulary. If ``docs`` is empty, the hard negatives alone
    make up the unknown class.
    """
    template_families, template_texts = zip(*(templates or standard_templates()))
    families = [UNKNOWN, *sorted(set(template_families))]
    classes = np.array([families.index(family) for family in template_families])
    vectorizer = _NgramFeatures([*template_texts, *NEAR_MISSES])
    shares = vectorizer.table(
        *vectorizer.find(pa.array(template_texts)), np.arange(len(template_texts))
    ).T
    shares /= np.maximum(shares.sum(axis=0), 1)

    lines = _sample_background_lines(docs, max_examples)
    coverage = (
        vectorizer.table(
            *vectorizer.find(pa.array(lines, pa.string())), np.arange(len(lines))
        )
        @ shares
    )
    background = [
        "",
        *(
            line
            for line, similarity in zip(lines, coverage.max(axis=1))
            if similarity < 0.6
        ),
    ]
    rng, examples_per_class = random.Random(0), 400
    examples = [(line, 0) for line in background]
    examples += [
        (_augment_sentence(negative, background, rng), 0)
        for negative in NEAR_MISSES * 60
    ]
    for template, class_id in zip(template_texts, classes):
        count = max(
            examples_per_class // np.count_nonzero(classes == class_id),
            len(template.split()),
        )
        examples += [
            (_augment_sentence(template, background, rng), class_id)
            for _ in range(count)
        ]
    texts, targets = zip(*examples)
    return LicenseModel(
        families,
        vectorizer,
        _fit_and_calibrate(vectorizer, texts, np.array(targets)),
        shares,
        classes,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add ``license_findings``, the sorted confirmed ``licenses``, and the primary ``license``.

    A finding holds a paragraph's UTF-8 byte range, predicted family, probability and similarity
    (the fraction of the family's closest template found in the paragraph). It is confirmed if both
    scores meet their thresholds. ``license`` is the most probable confirmed family, with ties going
    to the last by name, or ``unknown`` if none is confirmed.

    Null and empty texts have no findings. Each row is scanned in full and independently. Existing
    columns are preserved unless they share a name with an output column.
    """
    scan_udf = make_text_udf(
        lambda texts: model.scan(texts, min_probability, min_similarity),
        _FINDINGS_SCHEMA,
    )
    confirmed = F.filter("license_findings", lambda finding: finding.confirmed)
    families = confirmed["family"].alias("family")
    top_finding = array_max(arrays_zip(confirmed["probability"], families))
    return (
        repartition_small_input(docs)
        .withColumn("license_findings", scan_udf(col("text")))
        .withColumn("licenses", sort_array(array_distinct(families)))
        .withColumn("license", coalesce(top_finding["family"], lit(UNKNOWN)))
    )

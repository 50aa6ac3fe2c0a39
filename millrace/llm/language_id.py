"""Span-level language identification.

Each word is scored against each language using character n-gram counts. Languages that do not use
the word's script are excluded. Viterbi decoding then assigns a language to every word, with a
penalty for each language switch. Words in an unknown script are labelled undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from millrace.llm.arrays import (
    run_start_mask,
    time_major_layout,
    list_array,
    sizes_to_segment_ids,
    segment_sums,
    struct_array,
)
from millrace.llm.tables import repartition_small_input, with_struct_fields
from millrace.llm.text import SLICE_BYTES, Words, batch_slices, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The main Unicode ranges of each script. Letters outside them share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NGRAM_HASH_BITS = 16
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_MAX_NGRAM_ORDER = 3
# A language is a candidate for any script that accounts for at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.02
# Per-word penalties: the cap for candidate languages, and the fixed penalty for excluded ones.
_WORD_EVIDENCE = 6.0
_EXCLUSION_PENALTY = 1000.0

_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "lang_spans: array<struct<start: long, end: long, lang: string>>>"
)


class _WordCodePoints:
    """A vocabulary encoded as lower-case code points, with non-letters mapped to 0."""

    def __init__(self, words: Words):
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        joined = b" ".join([b"", *vocabulary, b""]).decode(errors="replace").lower()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.offsets = np.flatnonzero(code_points == ord(" "))
        script_lookup = np.ones(code_points.max() + 1, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
            for first, last in ranges:
                script_lookup[first : last + 1] = script_id
        script_lookup *= np.strings.isalpha(
            np.arange(len(script_lookup), dtype=np.uint32).view("U1")
        )
        self.scripts = script_lookup[code_points[:-1]]
        self._points = np.append(
            code_points[:-1] * (self.scripts > 0), np.zeros(_MAX_NGRAM_ORDER, np.uint32)
        )

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hash at each position for each n-gram order; 0 if the n-gram has no letters."""
        hashes = np.zeros(len(self.scripts), np.uint32)
        for shift in range(_MAX_NGRAM_ORDER):
            hashes = (hashes + self._points[shift : shift + len(hashes)]) * 0x9E3779B1
            yield (hashes * (2 * shift + 1)) >> (32 - _NGRAM_HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-likelihoods and script usage for each language."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray

    def score_words(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the letter count, known-script flag and language scores of each distinct word."""
        code_points = _WordCodePoints(words)
        ngrams = list(code_points.grams())
        scores = np.empty((len(words.vocabulary), len(self.languages)), np.float32)
        for lang_id, log_probs in enumerate(self.gram_scores):
            scores[:, lang_id] = (
                segment_sums(sum(map(log_probs.take, ngrams)), code_points.offsets)
                / _MAX_NGRAM_ORDER
            )
        word_scripts = np.maximum.reduceat(
            code_points.scripts, code_points.offsets[:-1]
        )
        is_candidate = (self.writes | ~self.writes.any(axis=0)).T[word_scripts]
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        scores = np.where(
            is_candidate,
            np.maximum(scores, -_WORD_EVIDENCE),
            np.float32(-_EXCLUSION_PENALTY),
        )
        has_known_script = self.writes.any(axis=0)[word_scripts]
        scores[~has_known_script] = 0
        return (
            segment_sums(code_points.scripts > 0, code_points.offsets, np.int64),
            has_known_script,
            scores,
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram hashes and scripts per language. Script features follow the n-gram buckets."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(
                language.as_py(), np.zeros(_NGRAM_BUCKETS + _NUM_SCRIPTS)
            )
            if len(counts_by_language) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
            for rows in batch_slices(texts, 2 * SLICE_BYTES):
                words = Words(texts[rows])
                code_points = _WordCodePoints(words)
                frequencies = np.repeat(
                    np.bincount(words.codes).astype(float), np.diff(code_points.offsets)
                )
                counts[_NGRAM_BUCKETS:] += np.bincount(
                    code_points.scripts, frequencies, _NUM_SCRIPTS
                )
                for ngrams in code_points.grams():
                    counts[:_NGRAM_BUCKETS] += np.bincount(
                        ngrams, frequencies, _NGRAM_BUCKETS
                    )
    for language, counts in counts_by_language.items():
        counts[[0, _NGRAM_BUCKETS]] = 0
        features = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "n": counts[features],
            }
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on n-gram and script counts from rows with a ``lang`` and letters in their ``text``.

    N-grams are hashed into a fixed-size table, so the model does not grow with the corpus.
    """
    labelled = repartition_small_input(docs).select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = np.zeros((len(languages), _NGRAM_BUCKETS + _NUM_SCRIPTS))
    lang_ids = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang_ids, totals["feature"].to_numpy()] = totals["n"].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_NGRAM_BUCKETS])
    )
    # A shared probability floor keeps unseen n-grams from favoring low-resource languages.
    return LanguageModel(
        languages,
        np.log(ngram_probs + 1e-6, dtype=np.float32),
        script_shares >= _MIN_SCRIPT_SHARE,
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state for each row of ``scores``, in sequences delimited by ``offsets``.

    Sequences are decoded as one batch, longest first. Ties prefer staying in the same state, then
    the lowest state index.
    """
    positions, step_offsets = time_major_layout(offsets)
    seq_indices = np.arange(len(offsets) - 1)
    trellis = np.empty(scores.shape[::-1], np.float32)
    for state, row in enumerate(trellis):
        row[positions] = scores[:, state]
    step_ranges = list(zip(step_offsets.tolist(), np.diff(step_offsets).tolist()))
    prev_scores = np.zeros((len(trellis), len(seq_indices)), np.float32)
    for start, count in step_ranges:
        step_scores = trellis[:, start : start + count]
        step_scores += prev_scores[:, :count]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -penalty)
    path = trellis.argmax(axis=0).astype(np.uint8)
    backpointers = np.where(
        trellis >= -penalty, np.arange(len(trellis), dtype=np.uint8)[:, None], path
    )
    for (start, _), (next_start, count) in zip(step_ranges[-2::-1], step_ranges[:0:-1]):
        path[start : start + count] = backpointers[
            path[next_start : next_start + count], start + seq_indices[:count]
        ]
    return path[positions]


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = Words(texts)
    undetermined_id = np.int16(len(model.languages))
    letter_counts, has_known_script, scores = model.score_words(words)
    word_indices = np.flatnonzero(letter_counts[words.codes])
    codes = words.codes[word_indices]
    offsets = np.searchsorted(word_indices, words.offsets)
    scores = scores.take(codes, axis=0)
    text_ids = sizes_to_segment_ids(np.diff(offsets))
    path = np.where(
        has_known_script[codes], viterbi(scores, offsets, penalty), undetermined_id
    )

    run_starts = np.flatnonzero(run_start_mask(path) | run_start_mask(text_ids))
    span_text_ids = text_ids[run_starts]
    span_langs = path[run_starts]
    span_offsets = np.append(run_starts, len(path))
    letter_totals = np.zeros((len(texts), undetermined_id + 1))
    np.add.at(
        letter_totals,
        (span_text_ids, span_langs),
        segment_sums(letter_counts[codes], span_offsets),
    )
    known_totals = letter_totals[:, :undetermined_id]
    predicted = known_totals.argmax(axis=1)
    logits = np.zeros_like(known_totals)
    is_main_lang = span_langs == predicted[span_text_ids]
    np.add.at(
        logits,
        span_text_ids[is_main_lang],
        segment_sums(scores, span_offsets)[is_main_lang],
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = exp_logits[np.arange(len(texts)), predicted] / exp_logits.sum(axis=1)

    labels = pa.array([*model.languages, UNDETERMINED])
    starts = np.where(
        run_start_mask(span_text_ids),
        0,
        words.starts[word_indices[run_starts]] - words.byte_offsets[span_text_ids],
    )
    is_last = np.roll(run_start_mask(span_text_ids), -1)
    ends = np.where(
        is_last, np.diff(words.byte_offsets)[span_text_ids], np.roll(starts, -1)
    )
    spans = struct_array(start=starts, end=ends, lang=labels.take(span_langs))
    return struct_array(
        lang_pred=labels.take(
            np.where(letter_totals.any(axis=1), predicted, undetermined_id)
        ),
        score=confidence
        * known_totals.max(axis=1)
        / np.maximum(letter_totals.sum(axis=1), 1),
        lang_spans=list_array(np.searchsorted(run_starts, offsets), spans),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``lang_spans``, using the full ``text`` as sole input.

    Spans are contiguous UTF-8 byte ranges ``[start, end)`` covering the text. ``lang_pred`` is the
    trained language whose spans contain the most letters; ties go to the first by name. ``score``
    is that language's share of all letters times its probability given those spans.

    A null text or one without letters gives ``und``, 0 and no spans, as does any text if the model
    has no languages. Words in a script that no trained language uses form ``und`` spans, which
    lower the score, down to 0 if there are no other spans. Rows are classified independently.
    Existing columns are preserved unless they share a name with an output column.
    """
    result = struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
    if model.languages:
        slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)
        predict_udf = make_text_udf(
            lambda texts: _predict_languages(texts, model, switch_penalty),
            _RESULT_SCHEMA,
            slice_bytes,
        )
        result = predict_udf(col("text"))
    return with_struct_fields(
        repartition_small_input(docs), result, ["lang_pred", "score", "lang_spans"]
    )

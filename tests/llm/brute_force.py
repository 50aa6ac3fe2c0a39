"""Brute-force reference implementations of the operators."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import lowered_words, split_words


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_shingles(text, shingle_size):
    words = lowered_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def cluster_by_jaccard(texts, shingle_size, threshold):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in component_ids
    ]


def remove_duplicate_spans(texts, length):
    """Yield each text's duplicate byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    doc_hashes = [
        [hash(d[i : i + length]) for i in range(len(d) - length + 1)] for d in encoded
    ]
    counts = Counter(window_hash for hashes in doc_hashes for window_hash in hashes)
    for data, hashes in zip(encoded, doc_hashes):
        mask = bytearray(len(data))
        for i, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def repeated_passages(texts, length):
    """Yield each text's word ranges covered by duplicate n-grams of ``length`` words."""
    tokenized = list(map(lowered_words, texts))
    doc_ngrams = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(tokenized, doc_ngrams):
        mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + length] = b"x" * length
        yield [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]


def compute_base_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def compute_base_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*lowered_words(text), None]
    )
    total = counts.total()
    for text in texts:
        frequencies = [counts[token] for token in [*lowered_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield len(frequencies), sum(map(bool, frequencies)), total, score


def load_reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def get_reference_token_ids(texts):
    encodings = load_reference_tokenizer().encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_valid_packing(chunks, doc_sizes, seq_lengths):
    """Assert that each token is packed once and sequences have no gaps; return the fill ratio."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in chunks:
        by_document[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
        if chunk.n_tokens:
            sequence = (chunk.sequence_id, chunk.sequence_tokens, chunk.sequence_length)
            by_sequence[sequence].append((chunk.sequence_offset, chunk.n_tokens))

    def count_contiguous_tokens(spans):
        starts, counts = zip(*sorted(spans))
        assert list(starts) == np.cumsum([0, *counts[:-1]]).tolist()
        return sum(counts)

    assert {
        doc_id: count_contiguous_tokens(spans) for doc_id, spans in by_document.items()
    } == doc_sizes
    assert all(
        len(by_document[n]) == 1
        for n, size in doc_sizes.items()
        if size <= max(seq_lengths)
    )
    assert len({sequence[0] for sequence in by_sequence}) == len(by_sequence)
    for (_, n_tokens, length), spans in by_sequence.items():
        assert count_contiguous_tokens(spans) == n_tokens and length == min(
            n for n in seq_lengths if n >= n_tokens
        )
    return sum(doc_sizes.values()) / sum(sequence[2] for sequence in by_sequence)

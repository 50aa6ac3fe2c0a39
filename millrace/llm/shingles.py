"""Word shingle sets, and signatures that similar sets are guaranteed to share."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import mix64, sorted_distinct
from millrace.llm.text import Words


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[shift : shift + n_windows]
    return mix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = Words(texts)
    hashes = words.hashes()
    offsets = words.offsets.tolist()
    windows = _window_hashes(hashes, width)
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            yield sorted_distinct(windows[start : end - width + 1])
        else:
            yield _window_hashes(hashes[start:end], max(end - start, 1))


def _size_classes(min_size: int, max_size: int) -> Iterator[int]:
    """Yield the upper bounds of the geometric size classes that cover the given range."""
    bound = 0
    while bound < max_size:
        bound += bound // 2 + 4
        if bound >= min_size:
            yield bound


def signatures(shingles: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, int]:
    """Return a set's signatures and how many may be missing from a set that meets ``threshold``.

    Two similar sets differ in at most ``1 - threshold`` of their union. Hashing the shingles into
    more buckets than there are differences guarantees that some buckets are identical in both; a
    signature is the hash of one bucket. The bucket count depends on the union's size class, so a
    set is partitioned once per possible class. If too few buckets are non-empty to guarantee a
    match, the shingles themselves are added; the other set in such a pair uses the same fallback.
    """
    size, (numerator, denominator) = len(shingles), threshold.as_integer_ratio()
    max_union_size = size * denominator // numerator
    sigs, min_matches = [], size
    for bound in _size_classes(size, max_union_size):
        n_buckets = bound * (denominator - numerator) * 9 // (denominator * 8) + 4
        sums = np.zeros(n_buckets, np.uint64)
        np.add.at(sums, (shingles % n_buckets).view(np.int64), shingles)
        sigs.append(sums[sums != 0] + bound)
        max_differences = (
            min(bound, max_union_size) * (denominator - numerator) // denominator
        )
        min_matches = min(min_matches, len(sigs[-1]) - max_differences)
    if min_matches < 1:
        sigs.append(shingles)
    sigs = np.concatenate(sigs)
    return sigs, len(sigs) - max(min_matches, 1)

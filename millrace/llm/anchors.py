"""Minimizer-based text chunking that assigns identical byte windows to the same bucket.

Each window's anchor (minimizer) depends only on its content: among the first
``anchor_position_count(window_size)`` positions, it is the one whose next eight bytes have the
lowest hash. Adjacent windows usually share an anchor and are grouped into a chunk. A chunk's bucket
is a hash of the bytes, starting at the anchor, that all of its windows contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import block_slices, run_start_mask, mix64
from millrace.llm.deep_shallow import KEY_BYTES, keys_at

_BLOCK_WINDOWS = 2**15


def anchor_position_count(window_size: int) -> int:
    """Return the number of candidate anchor positions in a window of ``window_size`` bytes."""
    return min(window_size * 2 // 3, window_size - KEY_BYTES + 1)


def _minimizer_positions(keys: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the leftmost minimum-hash position in each window of ``num_candidates`` keys."""
    indexed_hashes = keys * 0x9E3779B97F4A7C15
    indexed_hashes &= 0xFFFFFFFF00000000
    indexed_hashes |= np.arange(len(keys), dtype=np.uint64)
    span = 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        indexed_hashes = np.minimum(indexed_hashes[:-step], indexed_hashes[step:])
        span += step
    return indexed_hashes.astype(np.uint32)


def _hash_cores(keys: np.ndarray, anchors: np.ndarray, size: int) -> np.ndarray:
    offsets = np.minimum(np.arange(0, size, KEY_BYTES), size - KEY_BYTES)
    hashes = mix64(
        keys[anchors[:, None] + offsets]
        + offsets.astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    return hashes.sum(axis=1).view(np.int64)


def _consecutive_duplicate_mask(
    windows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Flag chunks that duplicate the immediately preceding chunk, as in periodic text."""
    is_duplicate = np.zeros(len(starts), bool)
    candidates = (
        np.flatnonzero((counts[1:] == counts[:-1]) & (np.diff(starts) == counts[1:]))
        + 1
    )
    start = starts[candidates]
    period = counts[candidates]
    first_window_matches = (windows[start] == windows[start - period]).all(axis=1)
    is_duplicate[candidates] = first_window_matches & (
        windows[start + period - 1] == windows[start - 1]
    ).all(axis=1)
    return is_duplicate


def split_anchored_chunks(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of chunks covering every ``window_size``-byte window of each text.

    Texts are delimited by ``offsets``. Each chunk has a ``text`` index, a ``bucket``, a ``start``
    offset within the text, a count of ``windows``, the distance from its start to its anchor
    (``lead``), and the number of contiguous ``copies`` of it.
    """
    num_candidates = anchor_position_count(window_size)
    keys = keys_at(data, "<")
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    for block in block_slices(len(data) - window_size + 1, _BLOCK_WINDOWS):
        anchors = _minimizer_positions(
            keys[block.start : block.stop + num_candidates - 1], num_candidates
        )
        is_chunk_start = run_start_mask(anchors)
        low, high = np.searchsorted(boundaries, [block.start, block.stop])
        is_chunk_start[boundaries[low:high] - block.start] = True
        local_starts = np.flatnonzero(is_chunk_start)
        starts = local_starts + block.start
        counts = np.diff(local_starts, append=len(is_chunk_start))
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        valid_idx = np.flatnonzero(starts + window_size <= offsets[text_idx + 1])
        is_duplicate = _consecutive_duplicate_mask(
            sliding_window_view(data, window_size), starts[valid_idx], counts[valid_idx]
        )
        deduped_idx = valid_idx[~is_duplicate]
        anchor_offsets = anchors[local_starts[deduped_idx]] - local_starts[deduped_idx]
        yield {
            "text": text_idx[deduped_idx],
            "bucket": _hash_cores(
                keys,
                starts[deduped_idx] + anchor_offsets,
                window_size - num_candidates + 1,
            ),
            "start": starts[deduped_idx] - offsets[text_idx[deduped_idx]],
            "windows": counts[deduped_idx],
            "lead": anchor_offsets,
            "copies": np.diff(np.flatnonzero(~is_duplicate), append=len(is_duplicate)),
        }

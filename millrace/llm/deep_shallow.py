"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Groups that remain tied have long
common prefixes, on which quicksort is slow, so they are sorted with blind tries. Each step
processes all unfinished groups in a single array operation.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import block_slices, run_start_mask

SHALLOW_BYTES = 16
KEY_BYTES = 8


def keys_at(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return a view whose element ``i`` is the eight bytes starting at ``data[i]`` as a uint64."""
    return np.ndarray(
        max(len(data) - KEY_BYTES + 1, 0), f"{byte_order}u8", data, strides=(1,)
    )


class _SuffixGroups:
    """Partially sorted suffixes. ``opens`` marks the start of each group of tied suffixes."""

    def __init__(self, suffixes: np.ndarray, buckets: np.ndarray):
        order = np.argsort(buckets)
        self.suffixes = suffixes[order]
        self.opens = run_start_mask(buckets[order])
        self._chance = np.random.default_rng(0)

    def tied(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a mask of ``indices`` in groups of two or more. They must cover whole groups."""
        is_start = self.opens[indices]
        return ~(is_start & np.append(is_start[1:], True))

    def draw(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each index's group id and a pivot suffix sampled at random for that group."""
        is_start = self.opens[indices]
        group_ids = np.cumsum(is_start) - 1
        starts = np.flatnonzero(is_start)
        offsets = self._chance.random(len(starts)) * np.diff(
            starts, append=len(indices)
        )
        return (
            group_ids,
            self.suffixes[indices[starts + offsets.astype(np.int64)]][group_ids],
        )

    def split(self, indices: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
        """Regroup ``indices`` by ascending ``sort_keys``, and return the permutation applied."""
        order = np.argsort(sort_keys, kind="stable")
        self.suffixes[indices] = self.suffixes[indices[order]]
        self.opens[indices] = run_start_mask(sort_keys[order])
        return order


def _multikey_quicksort(
    data: np.ndarray, groups: _SuffixGroups, max_depth: int
) -> None:
    """Partition groups three ways around a pivot; the equal partition advances to its next key."""
    keys = keys_at(data)
    indices = np.flatnonzero(groups.tied())
    depth = np.zeros(len(indices), np.int16)
    while len(indices):
        group_ids, pivots = groups.draw(indices)
        suffix_keys = keys[groups.suffixes[indices] + depth]
        pivot_keys = keys[pivots + depth]
        is_equal = suffix_keys == pivot_keys
        order = groups.split(
            indices, 3 * group_ids + is_equal + 2 * (suffix_keys > pivot_keys)
        )
        depth = (depth + np.int16(KEY_BYTES) * is_equal)[order]
        is_active = groups.tied(indices) & (depth + KEY_BYTES <= max_depth)
        indices = indices[is_active]
        depth = depth[is_active]


def _branch_sort_keys(
    windows: np.ndarray, suffixes: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Encode each suffix's first mismatch with its leaf as a key that sorts in trie order.

    The key is 0 for a suffix equal to the leaf. Left branches are negative, earliest mismatch
    first, and right branches are positive, latest mismatch first. The mismatched byte breaks ties.
    """
    suffix_bytes = windows[suffixes]
    leaf_bytes = windows[leaves]
    mismatch_idx = (suffix_bytes != leaf_bytes).argmax(axis=1)
    rows = np.arange(len(mismatch_idx))
    branch_byte = suffix_bytes[rows, mismatch_idx].astype(np.int64)
    sign = np.sign(branch_byte - leaf_bytes[rows, mismatch_idx])
    return sign * (windows.shape[1] - mismatch_idx) * 256 + branch_byte * np.abs(sign)


def _blind_trie_sort(data: np.ndarray, groups: _SuffixGroups, depth: int) -> None:
    """Sort each group by building a blind trie, one path per pass.

    One of the pending suffixes at each empty branch becomes its leaf. The others are compared with
    that leaf once and moved to the branch at their first mismatch. Nodes encode only a skip length
    and their branching bytes, and the node order gives the suffix order.
    """
    windows = sliding_window_view(data, depth)
    indices = np.flatnonzero(groups.tied())
    while len(indices):
        group_ids, leaves = groups.draw(indices)
        suffixes = groups.suffixes[indices]
        branch_keys = np.zeros(len(indices), np.int64)
        pending = np.flatnonzero(suffixes != leaves)
        for block in block_slices(len(pending), 2**18 // depth + 1):
            batch = pending[block]
            branch_keys[batch] = _branch_sort_keys(
                windows, suffixes[batch], leaves[batch]
            )
        order = groups.split(indices, group_ids * (depth + 1) * 512 + branch_keys)
        indices = indices[groups.tied(indices) & (branch_keys[order] != 0)]


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of each bucket, sorted on the first ``depth`` bytes.

    ``suffixes`` are positions in ``data`` with at least ``depth`` bytes remaining, and ``depth``
    must be at least 8. Returns the suffixes ordered by bucket and text, and a mask of those that
    match an adjacent suffix in the same bucket on all ``depth`` bytes.
    """
    groups = _SuffixGroups(suffixes, buckets)
    _multikey_quicksort(data, groups, min(SHALLOW_BYTES, depth))
    _blind_trie_sort(data, groups, depth)
    return groups.suffixes, groups.tied()

"""Voronoi partitioning for set similarity joins under Jaccard distance.

Each set is assigned to the cell of its nearest pivot. Sets far from every pivot go to an outlier
cell; they are roughly equidistant from all pivots and would otherwise be replicated to every cell.
By the triangle inequality, a set within ``radius`` of another cell's member lies in a margin along
the boundary. Replicating these margins makes each cell a smaller, self-contained join.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from millrace.llm.arrays import sizes_to_offsets, concat_ranges, union_components

PIVOTS = 8
_LEAF_SETS = 24


class Sets:
    """Non-empty sets stored as a flat array with offsets, with elements encoded as ids from 0."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        distinct, self.elements = np.unique(elements, return_inverse=True)
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self._marks = np.zeros(len(distinct), np.int32)

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, indices: np.ndarray) -> Sets:
        sizes = self.sizes[indices]
        return Sets(
            self.elements[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def compare(self, pivot: int, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances to ``pivot`` and an exact ``similarity >= threshold`` mask."""
        pivot_elements = self.elements[self.offsets[pivot] : self.offsets[pivot + 1]]
        self._marks[pivot_elements] = 1
        overlap = np.add.reduceat(
            self._marks[self.elements], self.offsets[:-1], dtype=np.int64
        )
        self._marks[pivot_elements] = 0
        union = self.sizes + len(pivot_elements) - overlap
        return (
            1 - overlap / union,
            overlap * threshold.denominator >= union * threshold.numerator,
        )


def assign_cells(distances: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a cells-by-sets membership mask from a pivots-by-sets distance matrix.

    Cell 0 is the outlier cell. A pair across a boundary only needs to be compared once, so sets are
    replicated only to higher-numbered cells.
    """
    radius = float(1 - threshold) + 1e-9
    outlier_cutoff = float(threshold) * 0.75
    min_distance = distances.min(axis=0)
    primary_cell = np.where(
        min_distance > outlier_cutoff, 0, distances.argmin(axis=0) + 1
    )
    within_margin = (
        distances <= np.minimum(min_distance + radius, outlier_cutoff) + radius
    )
    cell_ids = np.arange(1, len(distances) + 1)[:, None]
    return np.vstack([primary_cell == 0, within_margin & (cell_ids >= primary_cell)])


def should_split(squared_cell_sizes, region_size):
    """Check whether splitting a region saves enough comparisons. Accepts scalars or Columns."""
    return squared_cell_sizes <= 0.8 * region_size**2


def _link(
    sets: Sets, pivot: int, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the components matching ``pivot`` in ``labels`` in place; return distances to it."""
    distances, is_match = sets.compare(pivot, threshold)
    merged = np.zeros(len(labels), bool)
    merged[labels[is_match]] = True
    labels[merged[labels]] = merged.argmax()
    return distances


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    _, first, inverse = np.unique(values, return_index=True, return_inverse=True)
    return first[inverse]


def join_region(
    sets: Sets, initial_labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Sets are connected if their similarity meets ``threshold`` or their ``initial_labels`` match.
    Pairs already known to be connected are skipped, so a cluster of near-duplicates takes linear
    time.
    """
    labels = first_occurrence_indices(initial_labels)
    if len(sets) > _LEAF_SETS and labels.any():
        pivots = np.random.default_rng(0).choice(len(sets), PIVOTS, replace=False)
        membership = assign_cells(
            np.stack([_link(sets, p, labels, threshold) for p in pivots]), threshold
        )
        if should_split(np.square(membership.sum(axis=1)).sum(), len(sets)):
            for members in map(np.flatnonzero, membership):
                if len(members) > 1:
                    roots = join_region(sets.take(members), labels[members], threshold)
                    labels = union_components(labels, members, members[roots])
            return labels
    for member in np.flatnonzero(labels != np.bincount(labels).argmax()):
        if labels.any():
            _link(sets, member, labels, threshold)
    return labels

"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2018) over unit vectors.

Nodes are assumed to be in random order, so each layer is a prefix of the one below. Searches and
insertions are batched, with one array operation per hop.
"""

from __future__ import annotations

import numpy as np

from millrace.llm.arrays import block_slices, run_start_mask, concat_ranges

_INSERT_BATCH = 256
_SEARCH_CELLS = 2**23


class Graph:
    """An HNSW index. ``layers[l][node]`` holds a node's neighbors in layer ``l``, padded with -1.

    The first half are selected when the node is inserted; the rest are reverse edges added later.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 12, beam: int = 32) -> Graph:
        """Insert all vectors, linking each to up to ``degree`` of ``beam`` candidates per layer."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(
            vectors, [np.full((size, 2 * degree), -1, np.int32) for size in layer_sizes]
        )
        for level, size in reversed(list(enumerate(layer_sizes))):
            for batch in block_slices(size, _INSERT_BATCH):
                graph._insert(batch, level, beam)
        return graph

    def similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to the nodes in its row, with -inf for padding."""
        scores = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes >= 0, scores, -np.inf)

    def _walk(
        self, queries: np.ndarray, nodes: np.ndarray, layer: np.ndarray, limit: int
    ) -> None:
        """Beam search a layer, updating each row of ``nodes`` in place until fully expanded."""
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, limit:] = visited[:, -1] = visited[rows[:, None], nodes] = True
        scores = self.similarities(queries, nodes)
        frontier_scores = scores.copy()
        while len(rows := rows[frontier_scores[rows].max(axis=1) > -np.inf]):
            best_idx = frontier_scores[rows].argmax(axis=1)
            frontier_scores[rows, best_idx] = -np.inf
            neighbors = layer[nodes[rows, best_idx]]
            neighbors[visited[rows[:, None], neighbors]] = -1
            visited[rows[:, None], neighbors] = True
            new_scores = self.similarities(queries[rows], neighbors)
            improved = new_scores.max(axis=1) > scores[rows].min(axis=1)
            update_rows = rows[improved]
            neighbors = neighbors[improved]
            new_scores = new_scores[improved]
            merged_scores = np.hstack([scores[update_rows], new_scores])
            top_idx = np.argpartition(merged_scores, neighbors.shape[1], axis=1)[
                :, neighbors.shape[1] :
            ]
            top_idx += np.arange(len(update_rows))[:, None] * merged_scores.shape[1]
            scores[update_rows] = merged_scores.take(top_idx)
            nodes[update_rows] = np.hstack([nodes[update_rows], neighbors]).take(
                top_idx
            )
            frontier_scores[update_rows] = np.hstack(
                [frontier_scores[update_rows], new_scores]
            ).take(top_idx)

    def search(
        self, queries: np.ndarray, beam: int, level: int = 0, limit: int | None = None
    ) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbors per query.

        Only the first ``limit`` nodes of layer ``level`` are considered.
        """
        queries = queries.astype(np.float32)
        limit = limit or len(self.vectors)
        nodes = np.full((len(queries), beam), -1, np.int32)
        nodes[:, 0] = 0
        for block in block_slices(
            len(queries), min(_SEARCH_CELLS // len(self.vectors) + 1, 1024)
        ):
            for layer in self.layers[:level:-1]:
                self._walk(queries[block], nodes[block, : beam // 8 + 1], layer, limit)
            self._walk(queries[block], nodes[block], self.layers[level], limit)
        return nodes

    def _diverse(
        self, nodes: np.ndarray, scores: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select candidates, best first, that are closer to the new node than to any selected."""
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        selected = scores > -np.inf
        for rank in range(nodes.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        top_idx = np.argsort(~selected, axis=1, kind="stable")[:, :degree]
        return np.take_along_axis(np.where(selected, nodes, -1), top_idx, axis=1)

    def _insert(self, batch: slice, level: int, beam: int) -> None:
        """Link new nodes to neighbors selected from search results and earlier batch nodes."""
        layer = self.layers[level]
        new_nodes = np.arange(batch.start, batch.stop)
        vectors = self.vectors[batch]
        degree = layer.shape[1] // 2
        is_earlier = new_nodes < new_nodes[:, None]
        nodes, scores = np.where(is_earlier, new_nodes, -1), np.where(
            is_earlier, vectors @ vectors.T, -np.inf
        )
        if batch.start:
            candidates = self.search(vectors, beam, level, batch.start)
            nodes = np.hstack([nodes, candidates])
            scores = np.hstack([scores, self.similarities(vectors, candidates)])
        top_idx = np.argsort(-scores, axis=1)[:, :beam]
        nodes, scores = (
            np.take_along_axis(values, top_idx, axis=1) for values in (nodes, scores)
        )
        neighbors = self._diverse(nodes, scores, degree)
        layer[batch, : neighbors.shape[1]] = neighbors

        # Add reverse edges from each neighbor to the closest of the nodes that selected it.
        targets = np.unique(neighbors[neighbors >= 0])
        dst = np.concatenate([np.repeat(targets, degree), neighbors.ravel()])
        src = np.concatenate(
            [layer[targets, degree:].ravel(), np.repeat(new_nodes, neighbors.shape[1])]
        )
        dst, src = (endpoints[(dst >= 0) & (src >= 0)] for endpoints in (dst, src))
        similarity = np.einsum("ij,ij->i", self.vectors[dst], self.vectors[src])
        order = np.lexsort((-similarity, dst))
        in_degrees = np.diff(
            np.flatnonzero(run_start_mask(dst[order])), append=len(order)
        )
        col_idx = concat_ranges(np.full(len(in_degrees), degree), in_degrees)
        order = order[col_idx < 2 * degree]
        col_idx = col_idx[col_idx < 2 * degree]
        layer[dst[order], col_idx] = src[order]

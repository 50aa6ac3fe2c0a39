"""Near-duplicate embedding detection with one HNSW graph per shard.

The distinct vectors of each label are hash-partitioned into shards of bounded size, and every
vector queries every shard of its label. A search beam holds only a few nodes while a vector may
have thousands of near-duplicates, so each hit is expanded to its whole cluster: the nodes connected
to it by graph edges above the threshold. All candidates are verified in double precision. Tasks
return link counts and a spanning forest instead of individual pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from millrace.functions.columns import is_finite
from millrace.llm.arrays import (
    block_slices,
    run_start_mask,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    union_components,
    unpack_lists,
)
from millrace.llm.components import with_components
from millrace.llm.hnsw import Graph
from millrace.llm.tables import stored_result
from millrace.operators.lookup import lookup_join
from millrace.session import materialize

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
# Searches run in single precision, so they keep candidates within this tolerance of the threshold.
_SIMILARITY_TOLERANCE = 1e-4
_AUDIT_QUERIES = 128
_BLOCK_CELLS = 2**21


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    values, _ = unpack_lists(rows["embedding"].combine_chunks())
    vectors = values.reshape(len(rows), -1).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(rows: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph, and append each vector's node id and per-layer neighbors."""
    rows = rows.sort_by("leader").take(np.random.default_rng(0).permutation(len(rows)))
    layers = Graph.build(_unit_vectors(rows)).layers
    nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.concatenate(layers)[np.argsort(nodes, kind="stable")]
    neighbor_lists = list_array(
        np.arange(len(nodes) + 1) * adjacency.shape[1], adjacency.ravel()
    )
    rows = rows.append_column("node", [np.arange(len(rows))])
    return rows.append_column(
        "neighbors", list_array(sizes_to_offsets(np.bincount(nodes)), neighbor_lists)
    )


class Shard:
    """An HNSW graph and its near-duplicate clusters, each identified by its lowest node id."""

    def __init__(self, graph: Graph, threshold: float):
        self._graph = graph
        self._floor = threshold - _SIMILARITY_TOLERANCE
        self.clumps = np.arange(len(graph.vectors))
        for block in block_slices(len(self.clumps), 1024):
            nodes, neighbors = self._close(graph.vectors[block], graph.layers[0][block])
            self.clumps = union_components(self.clumps, nodes + block.start, neighbors)

    @classmethod
    def of_rows(cls, rows: pa.Table, threshold: float) -> Shard:
        neighbors = rows["neighbors"].combine_chunks()
        layer_counts = neighbors.value_lengths().to_numpy()
        neighbor_lists = neighbors.flatten()
        adjacency = unpack_lists(neighbor_lists)[0].reshape(len(neighbor_lists), -1)
        levels = concat_ranges(np.zeros_like(layer_counts), layer_counts)
        layers = [adjacency[levels == level] for level in range(layer_counts.max())]
        return cls(Graph(_unit_vectors(rows), layers), threshold)

    def _close(
        self, queries: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_idx, col_idx = np.nonzero(
            self._graph.similarities(queries, nodes) >= self._floor
        )
        return query_idx, nodes[query_idx, col_idx]

    def hits(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return distinct (query, cluster) matches, encoded as ``query * num_nodes + cluster``.

        Uses brute force instead of graph search when the beam is at least as wide as the shard.
        """
        num_nodes, matches = len(self.clumps), []
        cells_per_query = num_nodes if beam >= num_nodes else beam * queries.shape[1]
        for block in block_slices(len(queries), _BLOCK_CELLS // cells_per_query + 1):
            batch = queries[block].astype(np.float32)
            if beam >= num_nodes:
                query_idx, nodes = np.nonzero(
                    batch @ self._graph.vectors.T >= self._floor
                )
            else:
                query_idx, nodes = self._close(batch, self._graph.search(batch, beam))
            matches.append(
                np.unique((query_idx + block.start) * num_nodes + self.clumps[nodes])
            )
        return np.concatenate(matches)

    def audited_beam(
        self, queries: np.ndarray, beam: int, target: float
    ) -> tuple[int, float]:
        """Double ``beam`` until recall against brute force reaches ``target`` on a query sample.

        Real queries may rarely have a near-duplicate, so the sample also includes synthetic ones:
        indexed vectors perturbed by most of the allowed angle. Returns the beam and its recall.
        """
        rng = np.random.default_rng(0)
        vectors = self._graph.vectors
        num_nodes = len(self.clumps)
        noise = rng.normal(size=(_AUDIT_QUERIES, vectors.shape[1]))
        noise *= (
            0.9
            * np.sqrt(1 - self._floor**2)
            / np.linalg.norm(noise, axis=1, keepdims=True)
        )
        synthetic = rng.choice(vectors, _AUDIT_QUERIES) + noise
        synthetic /= np.linalg.norm(synthetic, axis=1, keepdims=True)
        sample = np.vstack([rng.choice(queries, _AUDIT_QUERIES), synthetic])
        ground_truth = self.hits(sample, num_nodes)
        while (
            recall := np.isin(ground_truth, self.hits(sample, beam)).mean()
        ) < target:
            # Brute force is cheaper than traversing a large fraction of the graph.
            beam = 2 * beam if 8 * beam < num_nodes else num_nodes
        return beam, recall


def _verify_candidate_pairs(
    vectors: np.ndarray,
    copy_counts: np.ndarray,
    clusters: np.ndarray,
    pairs: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of each cluster pair, encoded once as ``low * num_nodes + high``.

    Returns each node's link count, including exact duplicates of the linked vectors, and the lowest
    node id in its connected component.
    """
    num_nodes = len(vectors)
    order = np.argsort(clusters, kind="stable")
    sizes = np.bincount(clusters, minlength=num_nodes)
    starts = sizes_to_offsets(sizes)
    link_counts = np.zeros(num_nodes, np.int64)
    roots = np.arange(num_nodes)
    lows, highs = np.divmod(pairs, num_nodes)
    lows, highs = (ids[(lows != highs) | (sizes[lows] > 1)] for ids in (lows, highs))
    run_starts = np.flatnonzero(run_start_mask(lows))
    for low, paired_clusters in zip(lows[run_starts], np.split(highs, run_starts[1:])):
        candidates = order[
            concat_ranges(starts[paired_clusters], sizes[paired_clusters])
        ]
        for block in block_slices(sizes[low], _BLOCK_CELLS // len(candidates) + 1):
            members = order[starts[low] :][block]
            dedup_mask = (clusters[candidates] != low) | (candidates > members[:, None])
            linked = (
                vectors[members] @ vectors[candidates].T >= threshold
            ) & dedup_mask
            link_counts[members] += linked @ copy_counts[candidates]
            link_counts[candidates] += copy_counts[members] @ linked
            while (
                linked := linked & (roots[members, None] != roots[candidates])
            ).any():
                rows = np.flatnonzero(linked.any(axis=1))
                columns = np.flatnonzero(linked.any(axis=0))
                roots = union_components(
                    roots, members[rows], candidates[linked.argmax(axis=1)[rows]]
                )
                roots = union_components(
                    roots, candidates[columns], members[linked.argmax(axis=0)[columns]]
                )
    return link_counts, roots


def _search_shards(
    rows: pa.Table, threshold: float, beam: int, target: float
) -> pa.Table:
    """Find near-duplicates between two shards in both directions, or within a single shard."""
    rows = rows.sort_by([("shard", "ascending"), ("node", "ascending")])
    bounds = [
        *np.flatnonzero(run_start_mask(rows["shard"].to_numpy())).tolist(),
        len(rows),
    ]
    slices = list(map(slice, bounds, bounds[1:]))
    vectors = _unit_vectors(rows)
    shards = [Shard.of_rows(rows[shard_slice], threshold) for shard_slice in slices]
    clusters = np.concatenate(
        [shard.clumps + shard_slice.start for shard, shard_slice in zip(shards, slices)]
    )
    pairs, recalls = [], []
    for shard, shard_slice, query_slice in zip(shards, slices, reversed(slices)):
        tuned_beam, recall = shard.audited_beam(vectors[query_slice], beam, target)
        query_idx, cluster_ids = np.divmod(
            shard.hits(vectors[query_slice], tuned_beam), len(shard.clumps)
        )
        low, high = np.sort(
            [clusters[query_idx + query_slice.start], cluster_ids + shard_slice.start],
            axis=0,
        )
        pairs.append(low * len(rows) + high)
        recalls.append(recall)
    pairs = np.unique(np.concatenate(pairs))
    link_counts, roots = _verify_candidate_pairs(
        vectors, rows["copies"].to_numpy(), clusters, pairs, threshold
    )
    result_columns = {
        "links": link_counts,
        "root": rows["leader"].take(roots),
        "recall": [min(recalls)] * len(rows),
    }
    return pa.table(
        {"vector": rows["vector"], "leader": rows["leader"], **result_columns}
    )


def _vector_key() -> Column:
    """Return a SHA-256 hash of the label and embedding, or null if the row is invalid."""
    is_valid = forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    is_valid &= exists("embedding", lambda x: x != 0)
    is_valid &= col("label").isNotNull() & col("vec_id").isNotNull()
    return when(is_valid, unhex(sha2(to_json(struct("label", "embedding")), 256)))


def _group_without_coalescing(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by vector space and ``keys``, preventing Spark from coalescing small partitions."""
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 32
    )
    return rows.repartition(num_partitions, *_VECTOR_SPACE_KEYS, *keys).groupBy(
        *_VECTOR_SPACE_KEYS, *keys
    )


def _build_index(distinct_vectors: DataFrame, shard_vectors: int) -> DataFrame:
    shard_counts = distinct_vectors.groupBy(*_VECTOR_SPACE_KEYS).agg(
        ceil(count("*") / shard_vectors).alias("shards")
    )
    shard = pmod(xxhash64("vector"), "shards")
    sharded = lookup_join(
        distinct_vectors, shard_counts, _VECTOR_SPACE_KEYS
    ).withColumn("shard", shard)
    schema = f"{sharded.schema.toDDL()}, node long, neighbors array<array<int>>"
    return materialize(
        _group_without_coalescing(sharded, "shard").applyInArrow(_build_shard, schema)
    )


def _query_index(
    index: DataFrame, threshold: float, beam: int, min_recall: float
) -> DataFrame:
    def search_shard_pair(pair: pa.Table) -> pa.Table:
        return _search_shards(pair, threshold, beam, min_recall)

    replicated = index.withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
    pair_keys = {"low": least("shard", "other"), "high": greatest("shard", "other")}
    schema = "vector binary, leader long, links long, root long, recall double"
    return materialize(
        _group_without_coalescing(
            replicated.withColumns(pair_keys), *pair_keys
        ).applyInArrow(search_shard_pair, schema)
    )


@stored_result
def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    shard_vectors: int = 16_384,
    beam: int = 16,
    min_recall: float = 0.97,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, audited_recall)`` for every input row.

    Rows of ``(vec_id, embedding, label)`` are linked if their labels are equal and their cosine
    similarity is at least ``threshold``. There are no false positives. The approximate search may
    miss links, so beams are widened until sampled recall against brute force reaches
    ``min_recall``; ``audited_recall`` is the lowest recall among the searches involving the row.
    ``component_id`` is the minimum ``vec_id`` in the connected component, and that row is ``kept``.

    A row has no links if its id, label or vector is null, or its vector is zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked
    to each other, and rows with the same id belong to the same component. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1 or min_recall > 1:
        raise ValueError("threshold must lie in (0, 1], and min_recall cannot exceed 1")
    rows = vectors.select("vec_id", "label", "embedding")
    rows = materialize(rows.withColumn("vector", _vector_key()))
    distinct_vectors = materialize(
        rows.dropna(subset="vector")
        .groupBy("vector", "label", "embedding")
        .agg(F.min("vec_id").cast("long").alias("leader"), count("*").alias("copies"))
        .withColumn("dimensions", size("embedding"))
    )
    search_results = _query_index(
        _build_index(distinct_vectors, shard_vectors), threshold, beam, min_recall
    )
    by_vector = search_results.groupBy("vector")
    totals = by_vector.agg(
        F.sum("links").alias("links"), F.min("recall").alias("recall")
    )
    totals = totals.join(
        distinct_vectors.select("vector", "leader", "copies"), "vector"
    )
    row_stats = materialize(
        lookup_join(rows.select("vec_id", "vector"), totals, ["vector"])
    )
    edges = search_results.select("leader", "root").union(
        row_stats.select("vec_id", "leader")
    )
    return with_components(row_stats, "vec_id", edges).select(
        "vec_id",
        coalesce(col("links") + col("copies") - 1, lit(0)).alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
        col("recall").alias("audited_recall"),
    )

"""Reachability queries over many directed graphs at once.

Each task fully traverses one graph partition for a bundle of searches. A graph within the size
limit is a single partition and takes one pass. A larger graph starts with one partition per node.
After every pass, adjacent partitions are merged up to the limit, so the traversal depth roughly
doubles with each pass.
"""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.operators.lookup import lookup_join
from millrace.session import materialize

_RESULT_SCHEMA = "start string, node string, hops int, outside boolean"

# Approximate cap on edge traversals per input row, and the maximum rows per output batch.
_STEPS_PER_ROW = 2_000_000
_ROWS_PER_BATCH = 50_000


def _walk(
    adjacency: dict, entries: list[tuple[int, str]], closed: set[str]
) -> dict[str, tuple]:
    """Map each node reachable from ``(hops, node)`` entries to ``(minimum hops, outside flag)``."""
    reached = {}
    heapq.heapify(entries)
    while entries:
        hops, parent = heapq.heappop(entries)
        for node, outside in adjacency.get(parent, ()):
            if node not in reached and node not in closed:
                reached[node] = (hops + 1, outside)
                heapq.heappush(entries, (hops + 1, node))
    return reached


def _iter_reached_nodes(bundles: pa.RecordBatch) -> Iterator[tuple]:
    """Yield a tuple per reached node, prefixed with the index of its search in ``bundles``."""
    search_indices = itertools.count()
    for edges, searches in zip(bundles["edges"], bundles["searches"]):
        adjacency = defaultdict(list)
        for parent, node, outside in zip(
            *(field.to_pylist() for field in edges.values.flatten())
        ):
            adjacency[parent].append((node, outside))
        for search, search_index in zip(searches.values, search_indices):
            entries = defaultdict(list)
            closed = set(search["closed"].as_py() or ())
            for entry in search["entries"].as_py():
                entries[entry["start"]].append((entry["hops"], entry["node"]))
            for start, start_entries in entries.items():
                for node, result in _walk(adjacency, start_entries, closed).items():
                    yield search_index, start, node, *result


def _search_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.RecordBatch.from_struct_array(
            batch["searches"].flatten().field("key")
        )
        results = _iter_reached_nodes(batch)
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            indices, starts, nodes, hops, outside = map(pa.array, zip(*chunk))
            columns = [
                *keys.take(indices).columns,
                starts,
                nodes,
                hops.cast("int32"),
                outside,
            ]
            yield pa.record_batch(
                columns, [*keys.column_names, "start", "node", "hops", "outside"]
            )


def _search_parts(
    entries: DataFrame,
    closed: DataFrame,
    edges: DataFrame,
    graph: list[str],
    search: list[str],
) -> DataFrame:
    """Search each graph partition from its entry nodes, replicating its edges once per bundle."""
    part_key = [*graph, "part"]
    visit_key = [*search, "part"]
    grouped = edges.groupBy(*part_key, "slice")
    grouped = grouped.agg(
        collect_list(struct("parent", "node", "outside")).alias("edges")
    )
    edges_and_entries = edges.select(*part_key, lit(True).alias("is_edge")).union(
        entries.select(*part_key, lit(False))
    )
    steps = count_if("is_edge").cast("double") * count_if(~col("is_edge"))
    sizes = edges_and_entries.groupBy(*part_key).agg(
        ceil(steps / _STEPS_PER_ROW).alias("bundles")
    )
    visits = (
        lookup_join(entries, sizes.filter("bundles > 0"), part_key, "inner")
        .groupBy(
            *visit_key, pmod(xxhash64(*search, "start"), "bundles").alias("bundle")
        )
        .agg(collect_list(struct("start", "node", "hops")).alias("entries"))
    )
    closed_nodes = closed.groupBy(*visit_key).agg(collect_list("node").alias("closed"))
    searches = collect_list(struct(struct(*search).alias("key"), "entries", "closed"))
    bundles = (
        lookup_join(visits, closed_nodes, visit_key)
        .groupBy(*part_key, "bundle")
        .agg(searches.alias("searches"))
    )
    schema = StructType(
        [*entries.select(*search).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return (
        lookup_join(bundles, grouped, part_key, "inner")
        .select("edges", "searches")
        .repartition(entries.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_search_bundles, schema)
    )


def _starts(node_flags: DataFrame, search: list[str]) -> DataFrame:
    starts = node_flags.filter("is_start")
    return starts.select(
        *search, col("node").alias("start"), "node", lit(0).alias("hops")
    )


def _search_unpartitioned(
    node_flags: DataFrame, edges: DataFrame, graph: list[str], search: list[str]
) -> DataFrame:
    single_part = {"part": lit(0), "slice": lit(0), "outside": lit(False)}
    # Keep only closed nodes with an incoming edge, so their lists are bounded by the graph size.
    closed = lookup_join(
        node_flags.filter("is_closed"), edges, [*graph, "node"], "semi", stored=True
    )
    tables = (
        df.withColumns(single_part)
        for df in (_starts(node_flags, search), closed, edges)
    )
    return _search_parts(*tables, graph, search).drop("outside")


def _merge_partitions(
    nodes: DataFrame, edges: DataFrame, graph: list[str], limit: int, seed: int
) -> DataFrame:
    """Merge partitions that share the same minimum-hash neighbor, if they fit within ``limit``."""
    part_key = [*graph, "part"]
    cut_edges = edges.filter("outside")
    adjacent = cut_edges.select(*part_key, "other").union(
        cut_edges.select(*graph, "other", "part")
    )
    adjacent = adjacent.unionByName(
        nodes.withColumn("other", col("part")), allowMissingColumns=True
    )
    min_hash = F.min(xxhash64("other", lit(seed))).alias("union")
    candidates = adjacent.groupBy(*part_key).agg(
        min_hash, F.sum("weight").alias("weight")
    )
    groups = candidates.groupBy(*graph, "union").agg(
        (F.sum("weight") <= limit).alias("fits")
    )
    merges = lookup_join(
        candidates.drop("weight"), groups.filter("fits"), [*graph, "union"], "semi"
    )
    reassigned = lookup_join(nodes, merges, part_key).withColumn(
        "part", coalesce("union", "part")
    )
    return materialize(reassigned.drop("union"))


def _search_iteratively(
    node_flags: DataFrame,
    edges: DataFrame,
    graph: list[str],
    search: list[str],
    limit: int,
) -> DataFrame:
    node_key = [*graph, "node"]
    pair_key = [*search, "start", "node"]
    endpoints = edges.select(
        *graph, posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    nodes = endpoints.groupBy(*node_key).agg((F.sum("is_parent") + 1).alias("weight"))
    nodes = materialize(nodes.withColumn("part", xxhash64("node")))
    closed, frontier = node_flags.filter("is_closed"), _starts(node_flags, search)
    distances = frontier.limit(0)
    for seed in itertools.count():
        targets = nodes.select(*node_key, col("part").alias("other"))
        parents = nodes.withColumnRenamed("node", "parent")
        part_edges = lookup_join(
            lookup_join(edges, targets, node_key, stored=True),
            parents,
            [*graph, "parent"],
            stored=True,
        )
        # A node with more edges than the limit gets its own partition and is searched in slices.
        slice_id = pmod(xxhash64("node"), ceil(col("weight") / max(limit, 1)))
        outside = col("other") != col("part")
        part_edges = materialize(
            part_edges.withColumns({"slice": slice_id, "outside": outside})
        )
        frontier, closed_nodes = (
            lookup_join(df, nodes, node_key, "inner", stored=True)
            for df in (frontier, closed)
        )
        reached = _search_parts(frontier, closed_nodes, part_edges, graph, search)
        reached = lookup_join(reached, closed, [*search, "node"], "anti", stored=True)
        # A node joins the frontier only if its strictly shortest path has just left a partition.
        rank = F.min(2 * col("hops") + coalesce(col("outside").cast("int"), lit(0)))
        ranked = reached.unionByName(distances, allowMissingColumns=True).groupBy(
            *pair_key
        )
        ranked = materialize(
            ranked.agg(shiftright(rank, 1).alias("hops"), (rank % 2 == 1).alias("open"))
        )
        distances, frontier = ranked.drop("open"), ranked.filter("open")
        if frontier.isEmpty():
            return distances
        nodes = _merge_partitions(nodes, part_edges, graph, limit, seed)


def find_reachable_nodes(
    node_flags: DataFrame,
    edges: DataFrame,
    graph: Sequence[str],
    scope: Sequence[str] = (),
    task_limit: int = 200_000,
) -> DataFrame:
    """Return each ``node`` one or more edges from a ``start``, with the minimum ``hops``.

    ``edges`` point from ``parent`` to ``node`` in the graph identified by the ``graph`` columns.
    ``node_flags`` marks a ``node`` as a source (``is_start``) and/or as blocked (``is_closed``), in
    which case no path may enter it. Its ``scope`` columns identify independent searches of the same
    graph. ``task_limit`` is the maximum number of edges a task holds at once.
    """
    graph, search = list(graph), [*graph, *scope]
    node_flags = materialize(
        node_flags.select(*search, "node", "is_start", "is_closed")
    )
    edges = materialize(edges.select(*graph, "parent", "node"))
    large_graphs = edges.groupBy(*graph).count().filter(col("count") > task_limit)
    if large_graphs.isEmpty():
        return _search_unpartitioned(node_flags, edges, graph, search)
    large_flags = materialize(lookup_join(node_flags, large_graphs, graph, "semi"))
    large_edges = materialize(lookup_join(edges, large_graphs, graph, "semi"))
    return _search_unpartitioned(
        node_flags, lookup_join(edges, large_graphs, graph, "anti"), graph, search
    ).unionByName(
        _search_iteratively(large_flags, large_edges, graph, search, task_limit)
    )

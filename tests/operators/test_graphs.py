import random
from functools import cache
from unittest import mock

import pytest

from millrace.operators import reachability
from millrace.operators.components import group_by_shared_traits
from millrace.operators.reachability import find_reachable_nodes
from tests.support import assert_rows_equal, make_df

NODES_SCHEMA = "graph int, node string, weight int, parents array<string>"

# Task limits that force join-only, mixed and fully in-task execution, respectively.
LIMITS = [0, 14, 1000]


@pytest.fixture(scope="module")
def graphs():
    """Return small random graphs as ``{node: (weight, parents)}``, some with cycles."""
    rng = random.Random(6)

    def generate_graph():
        names = list("abcdefghi")[: rng.randint(1, 9)]
        return {
            name: (
                rng.randrange(3),
                rng.choices(names[:index] * 12 + names + [None, "?"] * 9, k=2),
            )
            for index, name in enumerate(names)
        }

    return [generate_graph() for _ in range(40)] + [
        {name: (1, list("abcde")) for name in "abcde"}
    ]


def compute_hop_distances(graph, start, closed=()):
    hops, frontier = {}, {start}
    for distance in range(1, len(graph) + 1):
        frontier = {
            node
            for node, (_, parents) in graph.items()
            if frontier & set(parents) and node not in closed
        }
        hops = dict.fromkeys(frontier, distance) | hops
    return hops


def solve_by_path_enumeration(graph):
    reachable_from_cycle = {
        node
        for start in graph
        if start in compute_hop_distances(graph, start)
        for node in compute_hop_distances(graph, start)
    }

    @cache
    def get_paths_to(node):
        parent_paths = [
            path
            for parent in graph[node][1]
            if parent in graph
            for path in get_paths_to(parent)
        ]
        return [(*path, node) for path in [(), *parent_paths]]

    path_weights = {
        path: sum(graph[node][0] for node in path)
        for end in graph.keys() - reachable_from_cycle
        for path in get_paths_to(end)
    }
    critical_nodes = {
        node
        for path, weight in path_weights.items()
        if weight == max(path_weights.values())
        for node in path
    }
    for node, (node_weight, _) in graph.items():
        max_path_weight = max(
            (weight for path, weight in path_weights.items() if path[-1] == node),
            default=None,
        )
        yield node, node_weight, max_path_weight, node in critical_nodes


@pytest.mark.parametrize("limit", LIMITS)
def test_reachability_respects_closed_nodes_in_each_search(spark, graphs, limit):
    rng = random.Random(7)
    edges, node_flags, expected = set(), [], []
    for graph_id, graph in enumerate(graphs):
        edges |= {
            (graph_id, parent, node)
            for node in graph
            for parent in graph[node][1]
            if parent in graph
        }
        for search_id in range(3):
            closed = {node for node in graph if rng.random() < search_id / 4}
            starts = {node for node in graph if rng.random() < 0.7}
            node_flags += [
                (graph_id, search_id, node, node in starts, node in closed)
                for node in graph
            ]
            expected += [
                (graph_id, search_id, start, *node_distance)
                for start in starts
                for node_distance in compute_hop_distances(graph, start, closed).items()
            ]
    reachable_df = find_reachable_nodes(
        make_df(
            spark,
            "graph int, search int, node string, is_start boolean, is_closed boolean",
            node_flags,
        ),
        make_df(spark, "graph int, parent string, node string", edges),
        ["graph"],
        ["search"],
        limit,
    )
    assert_rows_equal(reachable_df, expected)


@pytest.mark.parametrize(("limit", "most_passes"), [(20_000, 20), (200_000, 1)])
def test_searches_deep_ladder_subgraph_in_few_passes(spark, limit, most_passes):
    ladder_edges = [
        (0, f"{a}{n}", f"{b}{n + 1}") for n in range(3000) for a in "xy" for b in "xy"
    ]
    star_edges = [(0, "hub", f"leaf {leaf_id}") for leaf_id in range(21_000)]
    edges_df = make_df(
        spark, "graph int, parent string, node string", ladder_edges + star_edges
    )
    node_flags_df = make_df(
        spark,
        "graph int, node string, is_start boolean, is_closed boolean",
        [(0, "x0", True, True)],
    )
    with mock.patch.object(
        reachability, "_search_parts", wraps=reachability._search_parts
    ) as search_spy:
        reachable_df = find_reachable_nodes(
            node_flags_df, edges_df, ["graph"], task_limit=limit
        )
    assert_rows_equal(
        reachable_df,
        [(0, "x0", f"{side}{n}", n) for n in range(1, 3001) for side in "xy"],
    )
    assert search_spy.call_count <= most_passes


def test_batched_search_of_long_cycle_covers_all_start_nodes(spark):
    size = 1500
    node_flags_df = spark.range(size).selectExpr(
        "0 graph", "string(id) node", "true is_start", "false is_closed"
    )
    edges_df = spark.range(size).selectExpr(
        "0 graph", "string(id) parent", f"string((id + 1) % {size}) node"
    )
    totals_df = find_reachable_nodes(node_flags_df, edges_df, ["graph"]).selectExpr(
        "count(*)", "sum(hops)"
    )
    assert_rows_equal(totals_df, [(size * size, size * sum(range(size + 1)))])


def test_groups_items_transitively_by_shared_traits(spark):
    rng = random.Random(8)
    shuffled_items = rng.sample(range(40), 40)
    chain_rows = [
        (item, f"link {index + step}")
        for index, item in enumerate(shuffled_items)
        for step in (0, 1)
    ]
    hot_key_rows = [(item, "shared") for item in range(100, 400)]
    components_df = group_by_shared_traits(
        make_df(
            spark, "item int, trait string", [*chain_rows, *hot_key_rows, (50, "alone")]
        )
    )
    assert_rows_equal(
        components_df,
        [(item, 0) for item in range(40)]
        + [(item, 100) for item, _ in hot_key_rows]
        + [(50, 50)],
    )

import numpy as np
import pytest

from millrace.llm.embedding_dedup import Shard, embedding_components
from millrace.llm.hnsw import Graph
from tests.llm.brute_force import find_connected_components
from tests.support import assert_rows_equal, make_df

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<float>, label int, vector string, shard string"
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count):
    """Generate a shuffled mix of random base vectors and their near-duplicates.

    A third are base vectors, a third cluster around the first base vector, and a third are
    near-duplicates of randomly chosen base vectors.
    """
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(count // 3, 32)))
    near_dups = np.vstack([base[[0] * len(base)], rng.choice(base, len(base))])
    near_dups += rng.normal(size=near_dups.shape) * rng.uniform(
        0, 0.04, (len(near_dups), 1)
    )
    return rng.permutation(np.vstack([base, near_dups])).astype(np.float32)


def test_hnsw_search_finds_nearest_neighbors():
    vectors, queries = np.split(
        l2_normalize(np.random.default_rng(1).normal(size=(2200, 16))), [2000]
    )
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [2000, 166, 13, 1]
    exact_neighbors = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(list(map(np.isin, exact_neighbors, graph.search(queries, 48)))) > 0.95
    )


def test_beam_width_increases_until_target_recall_is_met():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(1500, 64)))
    beam_width, recall = Shard(Graph.build(vectors), 0.98).audited_beam(
        vectors, beam=1, target=0.99
    )
    assert 1 < beam_width < 1500 and recall >= 0.99


@pytest.mark.parametrize("shard_vectors", [400, 5000])
def test_dedup_has_high_recall_and_no_false_positives(spark, shard_vectors):
    vectors = generate_clustered_vectors(1500)
    labels = np.arange(len(vectors)) % 5 == 0
    rows = zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist())
    result_df = embedding_components(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), shard_vectors=shard_vectors
    )
    actual = result_df.sort("vec_id").toPandas()

    normalized = l2_normalize(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(normalized), dtype=bool)
    )
    degrees = adjacency.sum(axis=1)
    expected_ids = np.array(
        list(
            find_connected_components(
                range(len(normalized)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (actual.n_links <= degrees).all() and (
        expected_ids[actual.component_id] == expected_ids
    ).all()
    assert (actual.n_links == degrees)[degrees > 0].mean() > 0.97
    assert (actual.component_id == expected_ids).mean() > 0.98
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=100)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [3e38, 0.0], 1),
        (3, [1e-40, -0.0], 1),
        (3, [1e-40, -0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1), (8, [1.0], 1), (9, [2.0], 1)]
    expected = [(n, 0, n, True) for n in [*range(100, 112), 4, 5, 6, 7, None]]
    expected += [(n, 3, 1, n == 1) for n in (1, 2, 3, 3)] + [
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    assert_rows_equal(
        embedding_components(make_df(spark, EMBEDDINGS_SCHEMA, rows)).drop(
            "audited_recall"
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert_rows_equal(embedding_components(make_df(spark, EMBEDDINGS_SCHEMA, [])), [])

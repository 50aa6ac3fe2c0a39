import random

import numpy as np

from millrace.llm.arrays import union_components
from millrace.llm.components import connected_components
from tests.llm.brute_force import find_connected_components
from tests.support import assert_rows_equal, make_df


def test_union_components_assigns_minimum_node_id():
    edges = np.random.default_rng(0).integers(300, size=(200, 2))
    expected = find_connected_components(range(300), edges.tolist())
    assert union_components(np.arange(300), *edges.T).tolist() == list(
        expected.values()
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(150), 150)
    star_edges = [(9999, leaf) for leaf in range(1000, 3000)]
    edges = [*zip(chain, chain[1:]), *star_edges, (500, 500), (501, None), (None, None)]
    expected = [(node, 0) for node in range(1, 150)]
    expected += [(node, 1000) for node in [*range(1001, 3000), 9999]]
    assert_rows_equal(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )

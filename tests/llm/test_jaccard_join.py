import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import voronoi
from millrace.llm.arrays import sizes_to_offsets
from millrace.llm.jaccard_join import drop_near_duplicates, jaccard_components
from millrace.llm.shingles import shingle_sets, signatures
from tests.llm.brute_force import cluster_by_jaccard, get_shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


def generate_near_duplicate_chain(seed, count):
    """Generate texts where consecutive pairs are near-duplicates but the first and last are not."""
    return list(
        itertools.accumulate(
            range(count),
            lambda text, step: apply_random_edits(text, f"{seed} {step}", 2),
            initial=generate_text(seed, 70),
        )
    )


def generate_mixed_texts():
    near_duplicates = [
        apply_random_edits(generate_text("crowd", 80), seed, seed % 7)
        for seed in range(80)
    ]
    short_texts = [generate_text(seed, 1 + seed % 9, "ab") for seed in range(60)]
    overlapping_texts = [
        f"{generate_text(seed, 40)} {generate_text('passage', 60)}"
        for seed in range(30)
    ]
    texts = [
        *near_duplicates,
        *short_texts,
        *overlapping_texts,
        *generate_near_duplicate_chain("drift", 90),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_meet_minimum_signature_overlap(threshold):
    rng = np.random.default_rng(0)
    for size in [*range(1, 80), 300, 2000] * 10:
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        num_differing = int(size * (1 - threshold))
        offset = rng.integers(num_differing + 1)
        a, slack_a = signatures(union[offset:], threshold)
        b, slack_b = signatures(union[: size - num_differing + offset], threshold)
        assert len(np.intersect1d(a, b)) >= max(len(a) - slack_a, len(b) - slack_b, 1)


@pytest.mark.parametrize("seed", range(5))
def test_similar_pairs_share_a_cell_and_recursive_join_is_exact(seed):
    texts = generate_near_duplicate_chain(seed, 250)
    threshold = Fraction(17, 20)
    shingle_arrays = list(shingle_sets(pa.array(texts), 3))
    sets = voronoi.Sets(
        np.concatenate(shingle_arrays), sizes_to_offsets(list(map(len, shingle_arrays)))
    )
    distances, is_similar = map(
        np.stack, zip(*(sets.compare(n, threshold) for n in range(len(sets))))
    )
    membership = voronoi.assign_cells(distances[seed::33], threshold)
    assert (membership.T @ membership)[is_similar].all()
    assert voronoi.should_split(np.square(membership.sum(axis=1)).sum(), len(sets))
    component_ids = voronoi.join_region(sets, np.arange(len(sets)), threshold)
    assert component_ids.tolist() == [
        row[2] for row in cluster_by_jaccard(texts, 3, threshold)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(3, "0.9", 2**20), (3, "0.8", 12_000)]
)
def test_components_match_brute_force(spark, width, threshold, block_shingles):
    texts = generate_mixed_texts()
    components_df = jaccard_components(
        make_documents_df(spark, texts), width, float(threshold), block_shingles
    )
    assert_rows_equal(
        components_df, cluster_by_jaccard(texts, width, Fraction(threshold))
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 40).split()
    texts = [
        " ".join(subset)
        for subset in (words[:12], words[:11], words[20:31], words[20:30])
    ]
    components_df = jaccard_components(make_documents_df(spark, texts), 3, 0.9)
    assert_rows_equal(components_df, [(0, 10, 0), (1, 9, 0), (2, 9, 2), (3, 8, 3)])


def test_handles_edge_case_rows(spark):
    expected = [
        (n, len(get_shingles(text, 5)), 3 if n == 4 else n)
        for n, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(jaccard_components(make_edge_case_documents_df(spark)), expected)


def test_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents_df(spark))
    assert deduplicated_df.columns == make_edge_case_documents_df(spark).columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([None, *{row[0] for row in EDGE_CASE_ROWS} - {4}]),
    )


def test_deduplicates_ids_independently_of_row_order(spark):
    versions = [("b", "x"), ("a", "z"), ("a", "y")]
    orders = list(itertools.permutations(versions))
    rows = [
        (n, f"{n} {text}", source)
        for n, order in enumerate(orders)
        for text, source in order
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string, rank string", rows)
    )
    assert_rows_equal(deduplicated_df, [(n, f"{n} a", "y") for n in range(len(orders))])


def test_handles_empty_input(spark):
    assert_rows_equal(jaccard_components(make_empty_documents_df(spark)), [])

import random
from collections import defaultdict
from itertools import islice

import numpy as np

from millrace.llm.packing import (
    best_fit,
    downsize_bins,
    pack_documents,
    pack_tokens,
    sequence_costs,
)
from tests.llm.brute_force import assert_valid_packing
from tests.support import assert_rows_equal, make_df

SIZES_SCHEMA = "doc_id long, n_tokens long, row string, piece string, shard string"
TOKENS_SCHEMA = "doc_id long, token_ids array<int>, n_tokens string, pieces string"


def test_best_fit_minimizes_remaining_capacity():
    assert best_fit([7, 4, 4, 2], {10: 1}) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_best_fit_selects_new_bin_length_by_cost():
    assert best_fit([4, 4], {4: 4, 8: 7})[0] == [0, 0]
    assert best_fit([4, 4], {4: 4, 8: 9})[0] == [0, 1]
    assert best_fit([3] * 4, {4: 4, 12: 15})[0] == [0] * 4


def test_downsizes_bins_to_cheapest_sufficient_length():
    assert downsize_bins(np.array([1, 4, 5, 16]), {4: 4, 8: 20, 16: 16}).tolist() == [
        4,
        4,
        16,
        16,
    ]


def test_sharded_packing_covers_all_tokens_with_low_padding(spark):
    rng = random.Random(0)
    sizes = {doc_id: int(rng.lognormvariate(6.5, 1.2)) for doc_id in range(3000)}
    packed_df = pack_documents(
        make_df(spark, SIZES_SCHEMA, sizes.items()), shard_pieces=700
    )
    assert assert_valid_packing(packed_df.collect(), sizes, sequence_costs()) > 0.99


def test_pack_documents_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (None, 3), (4, 8), (4, 8), (5, 17)]
    packed_df = pack_documents(make_df(spark, SIZES_SCHEMA, rows), {4: 4, 8: 8})
    assert_rows_equal(
        packed_df.select("doc_id", "token_start", "n_tokens", "sequence_length"),
        [(1, 0, 0, None), (2, 0, 0, None), (None, 0, 3, 4), (4, 0, 8, 8), (4, 0, 8, 8)]
        + [(5, 0, 8, 8), (5, 8, 8, 8), (5, 16, 1, 4)],
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    docs = {n: rng.choices(range(1000), k=rng.randint(1, 80)) for n in range(200)}
    packed_df = pack_tokens(
        make_df(spark, TOKENS_SCHEMA, docs.items()), -1, {8: 9, 32: 33}, shard_pieces=90
    )
    sequences, pieces = packed_df.collect(), []
    for sequence in sequences:
        tokens = iter(sequence.token_ids)
        for piece in sequence.pieces:
            pieces.append(
                (piece.doc_id, piece.token_start, list(islice(tokens, piece.n_tokens)))
            )
        assert len(sequence.token_ids) == (8 if sequence.n_tokens <= 8 else 32)
        assert list(tokens) == [-1] * (len(sequence.token_ids) - sequence.n_tokens)
    restored = defaultdict(list)
    for doc_id, _, tokens in sorted(pieces):
        restored[doc_id] += tokens
    assert restored == docs
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_pack_tokens_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, []),
        (None, [7, None, 8, 9]),
        (4, [1, 2]),
        (4, [1, 2]),
        (5, [5] * 6),
    ]
    packed_df = pack_tokens(make_df(spark, TOKENS_SCHEMA, rows), 0, {2: 3, 4: 4}).sort(
        "sequence_id"
    )
    assert packed_df.select("token_ids", "pieces.doc_id").collect() == [
        ([5, 5, 5, 5], [5]),
        ([7, 8, 9, 0], [None]),
        ([1, 2, 1, 2], [4, 4]),
        ([5, 5], [5]),
    ]


def test_handles_empty_input(spark):
    assert_rows_equal(pack_documents(make_df(spark, SIZES_SCHEMA, [])), [])
    assert_rows_equal(pack_tokens(make_df(spark, TOKENS_SCHEMA, []), 0), [])

import math
import random

import numpy as np
import pytest

from millrace.llm.gru import EOS_ID, Network
from millrace.llm.lm_scoring import score_documents, train_recurrent_model
from tests.llm.brute_force import compute_base_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture
def small():
    """Return a network with a 12-token vocabulary and large random weights."""
    counts = np.arange(12, 0, -1)
    network = Network.for_counts(counts, hidden=4, classes=3)
    return network, np.random.default_rng(0).normal(
        size=len(network.initial_weights(counts))
    )


def test_gradients_match_finite_differences(small):
    network, weights = small
    rng = np.random.default_rng(1)
    window = (rng.normal(size=(4, 3)), *rng.integers(12, size=(2, 9, 3)))
    assert (window[1] == EOS_ID).any()
    _, gradient, _ = network.backpropagate(weights, *window)
    steps = 1e-6 * np.eye(len(weights))
    loss_plus, loss_minus = (
        [network.backpropagate(weights + delta, *window)[0] for delta in deltas]
        for deltas in (steps, -steps)
    )
    assert gradient == pytest.approx(
        np.subtract(loss_plus, loss_minus) / 2e-6, abs=1e-6
    )


def test_next_token_probabilities_sum_to_one(small):
    network, weights = small
    ids = np.array([[3, 7, next_id, EOS_ID] for next_id in range(12)]).ravel()
    scores = network.log_probabilities(weights, ids, np.arange(0, 49, 4))
    assert np.exp(scores[2::4]).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    small, monkeypatch
):
    network, weights = small
    monkeypatch.setattr("millrace.llm.gru._WINDOW_TOKENS", 5)
    sequences = [
        np.append(np.random.default_rng(n).integers(1, 12, n), EOS_ID)
        for n in (3, 40, 0, 17)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    scores = network.log_probabilities(weights, np.concatenate(sequences), offsets)
    for ids, doc_scores in zip(sequences, np.split(scores, offsets[1:-1])):
        unrolled = (np.zeros((4, 1)), np.roll(ids, 1)[:, None], ids[:, None])
        assert -doc_scores.mean() == pytest.approx(
            network.backpropagate(weights, *unrolled)[0]
        )


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)
    words = generate_text(0, 20).split()
    texts = [" ".join((words * 30)[rng.randrange(20) :][:400]) for _ in range(300)]
    model = train_recurrent_model(make_documents_df(spark, texts))
    held_out_texts = [" ".join(words * 3), " ".join(rng.sample(words * 3, 60))]
    ordered, shuffled = (
        score_documents(make_documents_df(spark, held_out_texts), model)
        .sort("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 3 and shuffled.perplexity > 20


def test_joined_and_in_memory_counts_form_one_token_distribution(spark):
    train_texts = [generate_text(n, 60, "abc") for n in range(20)]
    model = train_recurrent_model(
        make_documents_df(spark, train_texts), vocabulary=8, common_tokens=40
    )
    texts = [*sorted({word for text in train_texts for word in text.split()}), "unseen"]
    scored_df = score_documents(make_documents_df(spark, texts), model)
    assert_rows_equal(
        scored_df.select(BASE_COLUMNS),
        [(n, *row) for n, row in enumerate(compute_base_scores(train_texts, texts))],
    )

    def compute_probability(*ids):
        scores = model.network.log_probabilities(
            model.weights, np.array(ids), np.array([0, len(ids)])
        )
        return math.exp(scores.sum())

    single_word_probability = sum(
        compute_probability(token_id, EOS_ID) for token_id in range(1, 9)
    )
    assert sum(10**row.score for row in scored_df.collect()) == pytest.approx(
        single_word_probability, rel=1e-4
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark)
    texts = [row[1] for row in EDGE_CASE_ROWS]
    scored_df = score_documents(docs_df, train_recurrent_model(docs_df))
    expected = [
        (row[0], *baseline)
        for row, baseline in zip(EDGE_CASE_ROWS, compute_base_scores(texts, texts))
    ]
    assert_rows_equal(scored_df.select(BASE_COLUMNS), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_handles_empty_input(spark):
    model = train_recurrent_model(make_empty_documents_df(spark))
    assert_rows_equal(score_documents(make_empty_documents_df(spark), model), [])
    assert_rows_equal(
        score_documents(make_documents_df(spark, ["a b"]), model).select(BASE_COLUMNS),
        [(0, 3, 0, 0, 0.0)],
    )

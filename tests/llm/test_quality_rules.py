import random
import re

import numpy as np

from millrace.llm.decision_list import (
    Condition,
    DecisionList,
    covers,
    learn_decision_list,
)
from millrace.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.llm.brute_force import compute_base_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan

BASE_COLUMNS = ["doc_id", *COUNT_COLUMNS[:5], "base_failed"]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a "] * 12 + ["A ", "a\n", "\r\n", "\x0b", "#|\n", "é 🚚 "]
    texts = ["".join(rng.choices(parts, k=size % 70)) for size in range(500)]
    result_df = apply_quality_rules(make_documents_df(spark, texts), DecisionList(()))
    assert_rows_equal(
        result_df.select(BASE_COLUMNS),
        [(n, *compute_base_counts(text)) for n, text in enumerate(texts)],
    )


def test_base_rule_boundary_values(spark):
    repeated_text = f"{generate_text(0, 9)} 1 {generate_text(0, 9)} "
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        repeated_text + generate_text(2, 40),
        repeated_text + generate_text(2, 41),
    ]
    result_df = apply_quality_rules(make_documents_df(spark, texts), DecisionList(()))
    assert_rows_equal(
        result_df.select("doc_id", "kept"), enumerate([False, True, False, True])
    )


def test_sequential_covering_recovers_dnf_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    true_labels = (features[:, 0] > 0.85) | (features[:, 1] <= 0.3) & (
        features[:, 2] > 0.5
    )
    noisy_labels = true_labels ^ (rng.random(4000) < 0.02)
    rules = learn_decision_list("abc", features[:3000], noisy_labels[:3000]).rules
    held_out = dict(zip("abc", features[3000:].T))
    assert len(rules) <= 5
    assert (
        np.any([covers(rule, held_out) for rule in rules], axis=0) == true_labels[3000:]
    ).mean() > 0.98


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(1)
    assert not learn_decision_list(
        "ab", rng.random((600, 2)), rng.random(600) < 0.1
    ).rules
    assert not learn_decision_list("a", [[1.0]] * 10, [True, False] * 5).rules


def test_reports_first_matching_rule_without_python_udfs(spark):
    mostly_uppercase = Condition("capital_share", ">", 0.5)
    too_long = Condition("words", ">", 25)
    texts = [
        generate_text(0, 30).upper(),
        generate_text(0, 22).upper(),
        generate_text(0, 30),
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, texts),
        DecisionList(((mostly_uppercase, too_long), (mostly_uppercase,))),
    )
    assert_rows_equal(
        result_df.select("rule", "kept"),
        [
            ("capital_share > 0.5 AND words > 25", False),
            ("capital_share > 0.5", False),
            (None, True),
        ],
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark)
    rules = learn_quality_rules(
        docs_df, make_labels_df(spark, [(6, 1), (6, 0), (7, None), (None, 1), (0, 0)])
    )
    expected = [
        (row[0], *compute_base_counts(row[1]), not compute_base_counts(row[1])[-1])
        for row in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        apply_quality_rules(docs_df, rules).select(*BASE_COLUMNS, "kept"), expected
    )


def test_handles_empty_input(spark):
    rules = learn_quality_rules(
        make_empty_documents_df(spark), make_labels_df(spark, [])
    )
    assert_rows_equal(apply_quality_rules(make_empty_documents_df(spark), rules), [])

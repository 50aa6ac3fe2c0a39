import itertools

import numpy as np
import pytest

from millrace.llm.language_id import identify_languages, train_language_model, viterbi
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df

# Alphabet for each synthetic language.
ALPHABETS = {"aa": "aeilmnrs", "bb": "aoukptsz", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (n, generate_text(n, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(9)
    ]
    model = train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, (0, "123", "digits")])
    )
    assert model.languages == list(ALPHABETS)
    return (
        lambda *texts: identify_languages(make_documents_df(spark, texts), model)
        .sort("doc_id")
        .collect()
    )


def test_viterbi_finds_highest_scoring_path():
    scores = np.random.default_rng(0).normal(size=(140, 3)).astype(np.float32)
    offsets = np.cumsum([0, *[0, 1, 2, 3, 4, 5, 6, 7] * 5])
    decoded = viterbi(scores, offsets, penalty=0.8)
    for start, end in zip(offsets, offsets[1:]):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        path_scores = scores[np.arange(start, end), paths].sum(1) - 0.8 * (
            np.diff(paths) != 0
        ).sum(1)
        assert decoded[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_splits_multilingual_text_at_language_boundaries(identify):
    segments = [("aa", 20), ("cc", 60), ("bb", 20)]
    texts = [
        generate_text(lang, num_words, ALPHABETS[lang]).upper() + " 42 "
        for lang, num_words in segments
    ]
    ends = list(itertools.accumulate(len(text.encode()) for text in texts))
    [row] = identify("".join(texts))
    assert list(map(tuple, row.lang_spans)) == list(
        zip([0, *ends], ends, ["aa", "cc", "bb"])
    )
    assert row.lang_pred == "cc" and 0.5 < row.score < 0.7


def test_single_foreign_word_creates_span_only_if_script_differs(identify):
    context = generate_text("around", 20, ALPHABETS["aa"])
    same_script, other_script = identify(
        f"{context} kupo {context}", f"{context} где {context}"
    )
    assert [span.lang for span in same_script.lang_spans] == ["aa"]
    assert [span.lang for span in other_script.lang_spans] == ["aa", "cc", "aa"]


def test_text_without_letters_is_undetermined_and_unknown_script_scores_zero(identify):
    digits, greek = identify("12 + 3 🚚", "αβγ δε")
    assert (digits.lang_pred, digits.score, digits.lang_spans) == ("und", 0, [])
    assert (greek.lang_pred, greek.score, greek.lang_spans) == (
        "aa",
        0,
        [(0, 11, "und")],
    )


def test_unknown_script_with_few_known_words_scores_low(identify):
    greek, known = "αβγδ " * 45, "kupo " * 10
    [row] = identify(greek + known + greek)
    assert row.lang_spans == [(0, 405, "und"), (405, 455, "bb"), (455, 860, "und")]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.1))


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark)
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    expected = [
        (n, "und", 0.0) if n in (0, 1, 2) else (n, "en", 1.0)
        for n, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(predictions_df.select("doc_id", "lang_pred", "score"), expected)


def test_handles_empty_input(spark):
    model = train_language_model(make_empty_documents_df(spark))
    assert_rows_equal(identify_languages(make_empty_documents_df(spark), model), [])
    assert_rows_equal(
        identify_languages(make_documents_df(spark, ["abc"]), model),
        [(0, "abc", "und", 0.0, [])],
    )

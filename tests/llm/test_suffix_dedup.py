import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, lit

from millrace.llm.deep_shallow import sort_suffixes
from millrace.llm.suffix_dedup import find_repeats, kept_bytes, remove_repeats
from tests.llm.brute_force import repeated_passages, remove_duplicate_spans
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


def assert_matches_brute_force(docs_df, rows, length, **options):
    repeats_df = find_repeats(docs_df, length, **options)
    retained_col = kept_bytes(col("text"), col("removed_spans"))
    results = remove_duplicate_spans([row[1] for row in rows], length)
    expected = [(row[0], *result) for row, result in zip(rows, results)]
    assert_rows_equal(
        repeats_df.select("doc_id", "removed_spans", retained_col), expected
    )


@pytest.mark.parametrize("depth", [8, 13, 16, 40, 300])
def test_sorts_suffixes_and_flags_ties(depth):
    rng = random.Random(depth)
    parts = [bytes(rng.choices(b"\x00a\xff", k=rng.randrange(200))) for _ in range(4)]
    data = b"".join(rng.choice(parts)[rng.randrange(3) :] for _ in range(60))
    suffixes = np.arange(len(data) - depth + 1)
    sorted_suffixes, is_tied = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, suffixes % 2, depth
    )
    keys = [(offset % 2, data[offset : offset + depth]) for offset in sorted_suffixes]
    counts = Counter(keys)
    assert sorted(sorted_suffixes) == list(suffixes) and keys == sorted(keys)
    assert is_tied.tolist() == [counts[key] > 1 for key in keys]


@pytest.mark.parametrize(("length", "bucket_pieces"), [(8, 2048), (60, 2048), (60, 3)])
def test_spans_match_brute_force_across_bucket_sizes(spark, length, bucket_pieces):
    passage = generate_text("passage", 30, "aé")
    texts = [
        generate_text(n, n % 9, "ab")
        + passage[n % 5 : 40 + 3 * n]
        + generate_text(-n, 20, "ab")
        for n in range(60)
    ]
    texts += ["z" * size for size in (length - 1, length)] + [
        "y" * (length + 1),
        "0123456" * 40,
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        make_documents_df(spark, texts), rows, length, bucket_pieces=bucket_pieces
    )


def test_ignores_matches_below_min_length_or_crossing_document_boundaries(spark):
    min_length_span = generate_text(1, 200)[:400]
    short_span = generate_text(2, 200)[:399]
    texts = [
        f"1{min_length_span}2",
        f"3{min_length_span}4",
        f"5{short_span}6",
        f"7{short_span}8",
        min_length_span[:200],
        min_length_span[200:],
    ]
    repeats_df = find_repeats(make_documents_df(spark, texts).coalesce(1))
    assert_rows_equal(
        repeats_df.select("doc_id", inline("removed_spans")), [(0, 1, 401), (1, 1, 401)]
    )


@pytest.mark.parametrize(("words", "bucket_pieces"), [(1, 2048), (7, 2048), (7, 3)])
def test_passages_match_brute_force_across_bucket_sizes(spark, words, bucket_pieces):
    passage = generate_text("passage", 40, "aé").split()
    texts = [
        " ".join(
            [
                generate_text(n, n % 9),
                *passage[n % 5 : 4 + n],
                generate_text(f"tail {n}", 12),
            ]
        )
        for n in range(40)
    ]
    texts += ["z " * (words - 1), "z " * words, "y " * (words + 1), "0 1 2 " * 40]
    repeats_df = find_repeats(
        make_documents_df(spark, texts), 400, bucket_pieces, passage_words=words
    )
    expected = list(enumerate(repeated_passages(texts, words)))
    assert_rows_equal(repeats_df.select("doc_id", "repeated_passages"), expected)


def test_passages_count_words_regardless_of_length_case_and_whitespace(spark):
    words = random.Random(0).choices("abcdefgh", k=51)
    texts = [" ".join(words), "x y " + "\r\n".join(words).upper() + "\tz"]
    texts += [" ".join(words[:25]), " ".join(words[25:])]
    repeats_df = find_repeats(
        make_documents_df(spark, texts).coalesce(1), passage_words=51
    )
    assert_rows_equal(
        repeats_df.select("doc_id", inline("repeated_passages")),
        [(0, 0, 51), (1, 2, 53)],
    )


def test_passage_detection_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark).withColumn(
        "repeated_passages", lit("extra")
    )
    passages = repeated_passages([row[1] for row in EDGE_CASE_ROWS], 51)
    expected = [
        (row[0], doc_passages) for row, doc_passages in zip(EDGE_CASE_ROWS, passages)
    ]
    repeats_df = find_repeats(docs_df, passage_words=51)
    assert_rows_equal(repeats_df.select("doc_id", "repeated_passages"), expected)


@pytest.mark.parametrize("texts", [[], [" " * 500, "\n" * 500]])
def test_finds_no_passages_in_empty_or_blank_input(spark, texts):
    repeats_df = find_repeats(make_documents_df(spark, texts), passage_words=51)
    assert_rows_equal(repeats_df.select("repeated_passages"), [([],) for _ in texts])


def test_removal_leaves_valid_text_and_drops_emptied_rows(spark):
    shared_text = generate_text(3, 100)
    rows = [
        (1, f"a{shared_text}é!"),
        (2, f"b{shared_text}è?"),
        (3, shared_text),
        (4, "clean", None, None, 7),
        (5,),
    ]
    docs_df = make_df(spark, f"{DOCUMENTS_SCHEMA}, removed_spans int", rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a!", 2), (2, "b?", 2), (4, "clean", 7), (5, None, None)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(make_edge_case_documents_df(spark), EDGE_CASE_ROWS, 400)


def test_handles_empty_input(spark):
    assert_rows_equal(remove_repeats(make_empty_documents_df(spark)), [])

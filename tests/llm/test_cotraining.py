from pyspark.sql.functions import avg, col

from millrace.llm.cotraining import score_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_labels_df,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


def test_cotraining_propagates_pseudo_labels_between_views(spark):
    # Synthetic pages. Labelled low-quality pages are uppercase and come from one source. Unlabelled
    # pages from that source are tables instead, and a second source has unlabelled uppercase pages.
    page_types = [
        (str, "press"),
        (str.upper, "spam"),
        (str, "press"),
        (lambda text: text.replace(" ", " | "), "spam"),
        (str.upper, "other"),
    ]
    rows = [
        (n, page_types[n % 5][0](generate_text(n, 60)), "en", page_types[n % 5][1], 300)
        for n in range(2000)
    ]
    labels_df = make_labels_df(
        spark, [(n, 1 - n % 5) for n in range(2000) if n % 5 < 2]
    )

    def compute_mean_scores(rounds):
        scored_df = score_quality(
            make_df(spark, DOCUMENTS_SCHEMA, rows), labels_df, rounds=rounds
        )
        means = [
            avg(name).alias(name)
            for name in ("content_score", "metadata_score", "score")
        ]
        return sorted(scored_df.groupBy(col("doc_id") % 5).agg(*means).collect())

    baseline = compute_mean_scores(rounds=0)
    cotrained = compute_mean_scores(rounds=2)
    assert cotrained[3].content_score < 0.1 < 0.5 < baseline[3].content_score
    assert cotrained[4].metadata_score < 0.1 < 0.4 < baseline[4].metadata_score
    assert [row.score > 0.5 for row in cotrained] == [True, False, True, False, False]


def test_handles_edge_case_rows(spark):
    labels_df = make_labels_df(
        spark, [(6, 1), (6, 1), (7, None), (None, 0), (3, 1), (99, 0)]
    )
    scored_df = score_quality(make_edge_case_documents_df(spark), labels_df, rounds=1)
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(row[0], True) for row in EDGE_CASE_ROWS]
    )


def test_scores_default_to_half_without_labels(spark):
    scored_df = score_quality(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a b")]),
        make_labels_df(spark, []),
        rounds=1,
    )
    assert_rows_equal(scored_df, [(1, 0.5, 0.5, 0.5, True)])


def test_handles_empty_input(spark):
    assert_rows_equal(
        score_quality(
            make_empty_documents_df(spark), make_labels_df(spark, []), rounds=1
        ),
        [],
    )

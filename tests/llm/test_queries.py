"""Test the queries and pipeline on sample data against brute-force results or the sample labels."""

import hashlib
import struct
import zlib
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.__main__ import main
from millrace.llm.packing import sequence_costs
from millrace.llm.tables import load_table
from millrace.session import materialize
from tests.llm.brute_force import (
    assert_valid_packing,
    compute_base_counts,
    compute_base_scores,
    cluster_by_jaccard,
    get_reference_token_ids,
    repeated_passages,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_empty_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


class Sample:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.docs = (
            pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pandas()
        )
        self.labels = pq.read_table(folder / "labels.parquet").to_pandas()
        self.texts = list(self.docs.text)

    def run(self, query):
        return query(self.spark, self.folder).sort("doc_id")

    def remainders(self, num_folds):
        return np.array(
            [
                zlib.crc32(str(doc_id).encode()) % num_folds
                for doc_id in self.docs.doc_id
            ]
        )


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Sample(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Sample(spark, data_root / "sf0.01")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_jaccard_join(small):
    expected = cluster_by_jaccard(small.texts, 3, Fraction(9, 10))
    assert_rows_equal(small.run(queries.jaccard_join), expected)


def test_suffix_dedup(small):
    results = remove_duplicate_spans(small.texts, 400)
    passage_stats = [
        (sum(passage["end"] - passage["start"] for passage in passages), len(passages))
        for passages in repeated_passages(small.texts, 51)
    ]
    expected = [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            sha256(retained),
        )
        + passage_stats[n]
        for n, (text, (spans, retained)) in enumerate(zip(small.texts, results))
    ]
    assert_rows_equal(small.run(queries.suffix_dedup), expected)


def test_suffix_dedup_reports_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    long_passage = generate_text(1, 51)
    short_passage = generate_text(2, 50)
    texts = [
        f"1 {long_passage} 2",
        f"3 {long_passage} 4",
        f"5 {short_passage} 6",
        f"7 {short_passage} 8",
    ]
    make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    passage_stats = [(51, 1), (51, 1), (0, 0), (0, 0)]
    expected = [
        (n, len(text), 0, 0, sha256(text.encode()), *passage_stats[n])
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(queries.suffix_dedup(spark, str(tmp_path)), expected)


def test_bpe_round_trip_cli(small, tmp_path):
    expected = [
        (n, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode()))
        for n, (text, ids) in enumerate(
            zip(small.texts, get_reference_token_ids(small.texts))
        )
    ]
    main(["bpe-round-trip", small.folder, "--output", str(tmp_path / "out")])
    assert_rows_equal(pq.read_table(tmp_path / "out"), expected)


def test_training_sequences_cli(small, tmp_path):
    main(["training-sequences", small.folder, "--output", str(tmp_path / "out")])
    ids_with_eos = get_reference_token_ids(
        [f"{text}<|endoftext|>" for text in small.texts]
    )
    sequences = pq.read_table(tmp_path / "out").to_pylist()
    for sequence in sequences:
        tokens = []
        for piece in sequence["pieces"]:
            tokens += ids_with_eos[piece["doc_id"]][piece["token_start"] :][
                : piece["n_tokens"]
            ]
        assert sequence["token_ids"][: sequence["n_tokens"]] == tokens
    assert sum(sequence["n_tokens"] for sequence in sequences) == sum(
        map(len, ids_with_eos)
    )


def test_license_scan(sample):
    keywords = {"MIT": "MIT", "Apache": "Apache", "GPL": "GNU", "CC-BY-NC": "BY-NC"}
    keywords["proprietary"] = "rights reserved"
    expected = [
        sorted(family for family in keywords if keywords[family] in text)
        for text in sample.texts
    ]
    actual = [row.licenses for row in sample.run(queries.license_scan).collect()]
    assert [
        licenses for licenses, text in zip(actual, sample.texts) if not text.isupper()
    ] == [
        licenses for licenses, text in zip(expected, sample.texts) if not text.isupper()
    ]


def test_lm_scores_beat_unigram_baseline_on_held_out_documents(sample):
    scored = sample.run(queries.lm_scores).toPandas()
    held_out = sample.remainders(7) == 2
    expected = np.array(
        list(compute_base_scores(sample.docs.text[~held_out], sample.texts))
    )
    assert (scored.held_out == held_out).all()
    assert np.allclose(
        scored[["n_tokens", "n_known", "train_tokens", "base_score"]], expected, 1e-12
    )
    assert scored.score[held_out].sum() > 0.97 * scored.base_score[held_out].sum()


def test_language_id_on_held_out_documents(sample):
    predictions = sample.run(queries.language_id).toPandas()
    held_out = sample.remainders(5) == 0
    assert (predictions.held_out == held_out).all() and predictions.score.between(
        0, 1
    ).all()
    assert (predictions.lang_pred == sample.docs.lang)[held_out].mean() > 0.97


@pytest.mark.parametrize("query", [queries.quality_rules, queries.quality_classifier])
def test_quality_on_held_out_labels(spark, sample, tmp_path, query):
    sample.docs.to_parquet(tmp_path / "documents.parquet")
    sample.labels[:250].to_parquet(tmp_path / "labels.parquet")
    predictions = (
        query(spark, str(tmp_path)).toPandas().merge(sample.labels[250:], on="doc_id")
    )
    assert (predictions.kept == predictions.quality).mean() > 0.95


def test_each_pipeline_stage_produces_expected_output(spark, small):
    docs_df = load_table(spark, small.folder, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(small.docs.columns)
        docs_df = materialize(stage(spark, docs_df, small.folder))
        stage_outputs.append(docs_df.sort("doc_id").collect())
    identified, filtered, deduplicated, trimmed, packed = stage_outputs

    assert len(filtered) < len(identified) and len(identified) > 0.97 * len(small.texts)
    assert not any(compute_base_counts(row.text)[-1] for row in filtered)
    components = cluster_by_jaccard([row.text for row in filtered], 5, Fraction(4, 5))
    assert (
        deduplicated
        == [filtered[n] for n, _, component_id in components if n == component_id]
        != filtered
    )
    removal_results = remove_duplicate_spans(
        [row.text for row in deduplicated], corpus_pipeline.REPEAT_BYTES
    )
    assert [row.text for row in trimmed] == [
        retained.decode(errors="ignore") for _, retained in removal_results if retained
    ]
    sizes = {
        row.doc_id: len(ids)
        for row, ids in zip(
            trimmed, get_reference_token_ids([row.text for row in trimmed])
        )
    }
    assert assert_valid_packing(packed, sizes, sequence_costs()) > 0.95


def test_language_stage_drops_texts_in_unknown_script(spark, small):
    # Synthetic data: a Latin-script text and an unlabeled Greek text that quotes part of it.
    greek = f"{generate_text(1, 200, 'αβγδεζηθ')} {generate_text(0, 5)}"
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(0, generate_text(0, 200), "en"), (1, greek, None)]
    )
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, small.folder
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(0,)])


def test_language_stage_keeps_all_rows_without_usable_training_data(spark, small):
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(0, generate_text(0, 200), None), (1, None, "en")]
    )
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, small.folder
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(0,), (1,)])


def test_pipeline_handles_edge_case_rows(spark, small, tmp_path):
    make_edge_case_documents_df(spark).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    small.labels[:0].to_parquet(tmp_path / "labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        packed_df.select("doc_id").distinct(), [(None,), (-(2**63),), (6,), (7,)]
    )


def test_pipeline_handles_empty_input(spark, small, tmp_path):
    make_empty_documents_df(spark).write.parquet(str(tmp_path / "documents.parquet"))
    small.labels.to_parquet(tmp_path / "labels.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])

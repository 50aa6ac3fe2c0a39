import os
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from millrace.llm.bpe import (
    Encoder,
    Vocabulary,
    decode_lists,
    decoded_text,
    encode_documents,
    round_trip,
)
from tests.llm.brute_force import get_reference_token_ids, load_reference_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_empty_documents_df,
    make_edge_case_documents_df,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_edge_case_encoding_matches_reference_and_round_trips(vocabulary):
    rng = random.Random(0)
    parts = [*"   \n\t\r'''''stmdaeé1²!.-_\x00\x1c\x85 　́中🚚", "re", "ve", "ll", "'S"]
    parts += ["<|endoftext|>", "<|endof", "text|>", "the", "ing", "0" * 9, "=" * 40]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    texts += [
        unit * count
        for unit in ("a", " ", "ab", "-", "\n", "ÃÂ")
        for count in range(140)
    ]
    encoded = Encoder(vocabulary).encode(pa.array(texts))
    assert encoded.to_pylist() == get_reference_token_ids(texts)
    assert decode_lists(encoded, vocabulary).to_pylist() == texts


def test_unicode_tokenization_matches_reference(vocabulary):
    code_points = [cp for cp in range(0, 0x34000, 7) if not 0xD800 <= cp < 0xE000]
    texts = [f"a{chr(cp)}'s 1{chr(cp)}" for cp in code_points]
    assert Encoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == get_reference_token_ids(texts)


def test_encoder_backtracks_on_concatenated_tokens(vocabulary):
    rng = random.Random(1)
    words = [
        token.decode() for token in vocabulary.tokens().to_pylist() if token.isalpha()
    ]
    texts = ["".join(rng.choices(words, k=6)) for _ in range(4000)]
    assert Encoder(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == get_reference_token_ids(texts)


def test_decoding_arbitrary_ids_matches_reference(vocabulary):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=n % 8) for n in range(2000)
    ]
    expected = load_reference_tokenizer().decode_batch(
        id_lists, skip_special_tokens=False
    )
    decoded = decode_lists(
        pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32())), vocabulary
    )
    assert decoded.to_pylist() == [*expected, "", ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_edge_case_rows(spark, vocabulary):
    encoded_df = encode_documents(make_edge_case_documents_df(spark), vocabulary)
    expected_ids = get_reference_token_ids([row[1] for row in EDGE_CASE_ROWS])
    assert_rows_equal(
        encoded_df.select(
            "doc_id",
            "token_ids",
            "n_tokens",
            decoded_text(col("token_ids"), vocabulary),
        ),
        [
            (row[0], ids, len(ids), row[1] or "")
            for row, ids in zip(EDGE_CASE_ROWS, expected_ids)
        ],
    )


def test_round_trip_handles_edge_case_rows(spark, vocabulary):
    result_df = round_trip(make_edge_case_documents_df(spark), vocabulary)
    expected_ids = get_reference_token_ids([row[1] for row in EDGE_CASE_ROWS])
    packed_ids = [struct.pack(f"<{len(ids)}I", *ids) for ids in expected_ids]
    expected = zip(
        map(len, expected_ids), packed_ids, [row[1] or "" for row in EDGE_CASE_ROWS]
    )
    assert_rows_equal(result_df.select("n_tokens", "packed_ids", "decoded"), expected)


def test_handles_empty_input(spark, vocabulary):
    assert_rows_equal(encode_documents(make_empty_documents_df(spark), vocabulary), [])

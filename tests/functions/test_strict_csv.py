import random
import re
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from millrace.functions.strict_csv import parse_csv
from millrace.sources.csv_files import load_csv, parse_csv_files
from tests.support import corrupt_text, evaluate_expression


def parse_csv_texts(spark, texts, schema="key int, text string"):
    return evaluate_expression(
        spark, lambda text: parse_csv(text, StructType.fromDDL(schema)), "string", texts
    )


def records_of(result):
    return (
        None
        if result["problem"]
        else [tuple(record.values()) for record in result["records"]]
    )


def parse_csv_reference(text):
    """Parse CSV into lists of fields with a simple state machine; return None on bad quoting."""
    records = []
    fields = []
    field = None
    state = "start"
    pos = 0
    while pos < len(text):
        char = text[pos]
        if state == "quoted":
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif char == '"':
            if state == "bare":
                return None
            field = "" if state == "start" else field + '"'
            state = "quoted"
        elif char in ",\n" or text.startswith("\r\n", pos):
            fields = [*fields, field]
            field = None
            state = "start"
            if char != ",":
                records, fields = [*records, fields], []
            pos += char == "\r"
        elif char == "\r" or state == "closed":
            return None
        else:
            field, state = (field or "") + char, "bare"
        pos += 1
    if state == "quoted":
        return None
    return [*records, [*fields, field]] if fields or field is not None else records


def expected_records(text):
    records = parse_csv_reference(text)
    if records is None:
        return None
    for fields in records[1:]:
        if len(fields) != 2 or not re.fullmatch(
            " *[+-]?[0-9]+ *", "0" if fields[0] is None else fields[0]
        ):
            return None
    return [(key and int(key), value) for key, value in records[1:]]


def generate_corrupted_csvs():
    rng = random.Random(2)
    # Start from synthetic CSV files and add deliberately corrupted variants.
    texts = [
        'k,"t"\n1,a\r\n"2","b ""c"",\nd"\n,\n -3 ,""\n',
        "k\n4,e",
        "\n5,\\\n",
    ] * 700
    for _ in range(2):
        texts += [corrupt_text(text, rng, '",\r\n 1a') for text in texts]
    return texts


def test_corrupted_csv_matches_reference_parser(spark):
    texts = generate_corrupted_csvs()
    actual = map(records_of, parse_csv_texts(spark, texts))
    assert dict(zip(texts, actual)) == {text: expected_records(text) for text in texts}


@pytest.mark.parametrize("block_bytes", [3, 1000])
def test_corrupted_files_match_reference_for_any_block_size(
    spark, tmp_path, block_bytes
):
    edge_cases = [
        'h\n1,"2',
        'h\n1,x"y',
        "h\n1,a\n\n2,b",
        'h\r\n1,"x\r\ny"\r\n',
        "h\n1,a\r\n2,b\n",
    ]
    texts = sorted({*generate_corrupted_csvs(), *edge_cases})
    for i, text in enumerate(texts):
        (tmp_path / f"_{i}").write_bytes(text.encode())
    schema = StructType.fromDDL("key int, text string")
    blocks_by_text = {text: [] for text in texts}
    for block in (
        parse_csv_files(spark, str(tmp_path), schema, block_bytes).toArrow().to_pylist()
    ):
        blocks_by_text[texts[int(block["file_path"][1:])]].append(records_of(block))
    for text, blocks in blocks_by_text.items():
        if (expected := expected_records(text)) is None:
            assert None in blocks, text
        else:
            assert Counter(row for block in blocks for row in block) == Counter(
                expected
            ), text


def test_load_csv_error_reports_file_and_record_number(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h\n" + '1,"a\nb"\n' * 70 + "x,c\n")
    schema = StructType.fromDDL("key int, text string")
    with pytest.raises(Exception, match="bad_value in a.csv at record 71"):
        load_csv(spark, str(tmp_path / "a.csv"), schema, block_bytes=100).collect()


def test_preserves_string_values(spark):
    [result] = parse_csv_texts(
        spark, ['\ufeff"k",t\r\n1,NULL\r\n2,""\r\n3,\r\n4," a\\""\r\n🚚"']
    )
    assert records_of(result) == [(1, "NULL"), (2, ""), (3, None), (4, ' a\\"\r\n🚚')]


def test_reports_first_error_with_record_number(spark):
    results = parse_csv_texts(
        spark, ['h\n1,"a', "h\n1,a\n\n", "h\n1,a\n2,b\n2147483648,c\n4", "", "h"]
    )
    assert [(result["problem"], result["bad_record_no"]) for result in results] == [
        ("bad_quoting", None),
        ("wrong_field_count", 2),
        ("bad_value", 3),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize("key_type", ["bigint", "decimal(38,0)"])
def test_rejects_fractional_key(spark, key_type):
    results = parse_csv_texts(spark, ["h\n1.5", "h\n15"], f"key {key_type}")
    assert list(map(records_of, results)) == [None, [(15,)]]


def test_parses_large_file_and_field_without_truncation(spark):
    text = "h\n" + "1,a\n" * 100_000 + '2,"' + 'x""' * 100_000 + '"'
    records = records_of(parse_csv_texts(spark, [text])[0])
    assert len(records) == 100_001
    assert records[-1] == (2, 'x"' * 100_000)

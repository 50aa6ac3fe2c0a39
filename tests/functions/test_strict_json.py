import json
import random

import pytest

from millrace.functions.strict_json import (
    listed_strings,
    number_members,
    parse_json_map,
    parse_strict,
    parse_typed_members,
)
from tests.support import corrupt_text, evaluate_expression

VALID_JSON = [
    '{"1001": 301.27, "1002": 433.21, "1003": 502.22}',
    '{"b": 1, "a": -0.5e+3, "b": 2, "\\u0061": 3.10, "": 0}',
    '{"a": {"x": [1, {"y": 2}], "x": null}, "b:1": "2", "a": 1E2}',
    ' {\t"q\\"1": 1 ,\r\n"\\\\": true, "注": 12345678901234567890.123456789012345678901}\n',
    '["a", 1, "", ["b"], null, {"c": "d"}, "12 "]',
    '"just \\u00e9 text"',
    "{}",
]

# Handcrafted adversarial inputs that try to bypass the parser's validation.
EDGE_CASE_JSON = [
    None,
    "",
    " ",
    "null",
    "1",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 1,}',
    '{"a": 1}{"a": 1}',
    '{"a": 1}, {"a": 1}',
    '{"a": 1}]',
    '{"a": 1}], "value": [{"b": 2}',
    '{"a": 1}]}, "x": {"value": [{"b": 2}',
    '{"a": 1}]}}',
    '{"a": {1: 2}, "a": 1}',
    '{"a": 1} // note',
    '\ufeff{"a": 1}',
    '{"a":\u00a01}',
    '{"a":\x0c1}',
    '{"a\tb": 1}',
    '{"a": +1}',
    '{"a": .5}',
    '{"a": ٣}',
    '{"corrupt": 1}',
]


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def refuse(constant):
    raise ValueError(constant)


def parse_json_reference(text):
    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    # Fuzz the valid documents by corrupting them once or twice.
    alphabet = '{}[]",:\\ \n019.-e'
    corrupted = [
        corrupt_text(text, rng, alphabet) for text in VALID_JSON for _ in range(900)
    ]
    return (
        VALID_JSON
        + EDGE_CASE_JSON
        + corrupted
        + [corrupt_text(text, rng, alphabet) for text in corrupted]
    )


def test_parse_strict_validation_matches_stdlib_parser(spark, texts):
    actual = evaluate_expression(
        spark,
        lambda text: parse_strict(text, "struct<a: string>").isNotNull(),
        "string",
        texts,
    )
    assert dict(zip(texts, actual)) == {
        text: isinstance(parse_json_reference(text), dict) for text in texts
    }


def test_number_members_matches_stdlib_parser(spark, texts):
    def get_expected(text):
        value = parse_json_reference(text)
        if not isinstance(value, dict):
            return None
        return [
            {
                "name": key,
                "number": member if isinstance(member, RawJsonNumber) else None,
            }
            for key, member in value.items()
        ]

    actual = evaluate_expression(spark, number_members, "string", texts)
    assert dict(zip(texts, actual)) == {text: get_expected(text) for text in texts}


def test_listed_strings_matches_stdlib_parser(spark, texts):
    def get_expected(text):
        value = parse_json_reference(text)
        return [
            x for x in (value if isinstance(value, list) else [value]) if type(x) is str
        ]

    actual = evaluate_expression(spark, listed_strings, "string", texts)
    assert dict(zip(texts, actual)) == {text: get_expected(text) for text in texts}


@pytest.mark.parametrize("extra", ['"7": -1', '"\\u0037": -1'])
def test_parses_large_object_with_duplicate_key(spark, extra):
    text = "{" + "".join(f'"{i}": {i}, ' for i in range(100_000)) + extra + "}"
    [members] = evaluate_expression(spark, number_members, "string", [text])
    assert len(members) == 100_000
    assert members[7] == {"name": "7", "number": "-1"}


def test_rejects_long_malformed_tokens_in_linear_time(spark):
    texts = ['{"a": "' + '\\"' * 300_000, "{" + "1" * 300_000 + ": 1}"]
    assert evaluate_expression(spark, number_members, "string", texts) == [None, None]


def test_parse_json_map_keeps_last_value_for_duplicate_key(spark):
    actual = evaluate_expression(
        spark, parse_json_map, "string", ['{"a": 1, "b": 5, "a": 2}', "{}"]
    )
    assert actual == [[("a", 2.0), ("b", 5.0)], []]


@pytest.mark.parametrize("text", ['{"a": null}', '{"a": "1.5"}', "{bad", None])
def test_parse_json_map_requires_object_with_numeric_values(spark, text):
    with pytest.raises(Exception, match="not a JSON object of numbers"):
        evaluate_expression(spark, parse_json_map, "string", [text])


def test_parse_typed_members_returns_null_on_type_mismatch(spark):
    cases = {
        '{"n": 3, "x": 3, "s.t": "3"}': {"n": 3, "x": 3.0, "s.t": "3"},
        '{"n": 3.0, "x": "3", "s.t": 3}': {"n": None, "x": None, "s.t": None},
        '{"n": 1e2, "x": 1e2, "s.t": " a "}': {"n": None, "x": 100.0, "s.t": " a "},
        '{"N": 1, "inner": {"n": 1}, "x": true, "s.t": ["a"]}': {
            "n": None,
            "x": None,
            "s.t": None,
        },
        '{"n": 1, "n": null, "x": null, "x": 2}': {"n": None, "x": 2.0, "s.t": None},
        '[{"n": 1}]': None,
    }
    members = [("n", "bigint"), ("x", "double"), ("s.t", "string")]
    assert evaluate_expression(
        spark, lambda text: parse_typed_members(text, members), "string", cases
    ) == list(cases.values())


def test_parses_long_key_regardless_of_other_members(spark):
    key = "k" * 60_000
    other_members = ['"a": 2', '"\\u0061": 2', f'"a": {{"{key}": ["}}:"]}}, "a": 2']
    actual = evaluate_expression(
        spark, number_members, "string", [f'{{"{key}": 1, {m}}}' for m in other_members]
    )
    assert actual == [[{"name": key, "number": "1"}, {"name": "a", "number": "2"}]] * 3

"""Strict JSON parsing (RFC 8259) using native Spark expressions.

Plain ``from_json`` is too permissive to validate a feed: it accepts single quotes and ``NaN``,
ignores content after the first value, keeps both entries of a duplicate key, and cannot distinguish
``12`` from ``"12"``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from millrace.functions.columns import as_column, evaluate_once, quote_identifier

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomized, like a MIME boundary, to avoid collisions with the input.
_BOUNDARY = "x" + secrets.token_hex(8)

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# The lookbehinds stop the regex from retrying at every position inside a malformed token.
_STRING_OR_NUMBER = rf'(?<!\\)"((?:[^"\\]++|\\.)*+)"|(?<!\d)({_NUMBER})(?!{_SPACE}:)'

# Matches the next member of a flat object with numeric values and no escapes in its keys.
_PLAIN_MEMBER = (
    rf'\G(?:\A{_SPACE}\{{|(?!\A),){_SPACE}"[^"\\\x00-\x1f]*+"{_SPACE}:{_SPACE}({_NUMBER}){_SPACE}'
    rf'(?=,{_SPACE}"|\}}{_SPACE}\z)'
)


def parse_strict(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null otherwise.

    The text is wrapped in an envelope. Truncated or trailing input breaks the envelope's structure,
    so one pass both parses and validates. Spark's parser rejects keys over 50,000 characters and
    more than 1,000 levels of nesting.
    """
    envelope = concat(
        lit(f'{{"{_BOUNDARY}":{{"value":['),
        as_column(text),
        lit(f'],"{_BOUNDARY}":null}}}}'),
    )

    def unwrap(parsed: Column) -> Column:
        members = parsed[_BOUNDARY]
        is_valid = (
            parsed["corrupt"].isNull()
            & (map_keys(members) == lit(["value", _BOUNDARY]))
            & (size(members["value"]) == 1)
        )
        return when(is_valid, get(members["value"], 0))

    schema = f"{_BOUNDARY} map<string, array<{data_type}>>, corrupt string"
    return evaluate_once(from_json(envelope, schema, _OPTIONS), unwrap)


def _tag_scalars(text: Column) -> Column:
    """Rewrite ``12.5`` to ``"12.5 "`` and ``"abc"`` to ``" abc"``.

    When parsed as strings, tagged scalars retain their JSON type and numbers their original digits.
    """
    return regexp_replace(text, _STRING_OR_NUMBER, '"$2 $1"')


def _extract_number_text(marked: Column) -> Column:
    return when(marked.rlike(r"\A[-0-9]"), rtrim(marked))


def _extract_string_value(marked: Column) -> Column:
    return when(marked.startswith(" "), substr(marked, lit(2)))


def _parse_keys_and_values(marked: Column) -> Column:
    """Parse a tagged object into alternating keys and values. Return null for non-objects.

    The parser limits key length but accepts long string values, so the syntax is validated with
    all strings emptied, and the members are read from the same text rewritten as nested arrays.
    """
    array_json = marked
    for delimiter, replacement in {"{": "[", "}": "]", ":": ","}.items():
        delimiter_pattern = rf'\G((?:[^"{delimiter}]++|{_STRING})*+)[{delimiter}]'
        array_json = regexp_replace(array_json, delimiter_pattern, f"$1{replacement}")
    structure_only = regexp_replace(marked, rf'\G([^"]*+){_STRING}', '$1""')
    is_object = parse_strict(structure_only, "map<string, string>").isNotNull()
    return when(is_object, parse_strict(array_json, "array<string>"))


def _take_every_other(values: Column, parity: int) -> Column:
    return F.filter(values, lambda _, i: i % 2 == parity)


def _deduplicate_keys(members: Column) -> Column:
    """Deduplicate keys by sorting, keeping each key's first position and last value."""

    def merge_duplicates(sorted_members: Column) -> Column:
        def get_run_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_members,
                lambda x, i: ~x["name"].eqNullSafe(
                    get(sorted_members, i + offset)["name"]
                ),
            )

        deduplicated = zip_with(
            get_run_boundaries(-1),
            get_run_boundaries(1),
            lambda first, last: struct(first["at"], last["member"].alias("member")),
        )
        return sort_array(deduplicated)["member"]

    indexed = transform(
        members,
        lambda x, i: struct(x["name"].alias("name"), i.alias("at"), x.alias("member")),
    )
    has_duplicates = size(array_distinct(members["name"])) < size(members)
    return when(
        has_duplicates, evaluate_once(sort_array(indexed), merge_duplicates)
    ).otherwise(members)


def number_members(text: Column | str) -> Column:
    """Parse a JSON object into ``array<struct<name, number>>``. Return null for other input.

    ``number`` is the value's original text, or null if it is not numeric. A duplicate key keeps
    its first position and its last value.

    Flat objects without escapes use a regex fast path, several times faster than the JSON parser
    that handles everything else. Neither path limits key length.
    """
    text = as_column(text)
    regex_parts = struct(
        _take_every_other(split(text, '"'), 1).alias("name"),
        regexp_extract_all(text, lit(_PLAIN_MEMBER), 1).alias("number"),
    )

    def build_member(name: Column, value: Column) -> Column:
        return struct(
            _extract_string_value(name).alias("name"),
            _extract_number_text(value).alias("number"),
        )

    fallback = evaluate_once(
        evaluate_once(_tag_scalars(text), _parse_keys_and_values),
        lambda items: zip_with(
            _take_every_other(items, 0), _take_every_other(items, 1), build_member
        ),
    )

    def select_parse_result(parts: Column) -> Column:
        names = parts["name"].alias("name")
        numbers = parts["number"].alias("number")
        # The regex stops at the first unsupported token, which leaves a key without a value.
        is_plain = (size(numbers) > 0) & (size(numbers) == size(names))
        return when(is_plain, arrays_zip(names, numbers)).otherwise(fallback)

    return evaluate_once(
        evaluate_once(regex_parts, select_parse_result), _deduplicate_keys
    )


def parse_json_map(text: Column | str) -> Column:
    """A JSON object of numbers as ``map<string, double>``. Any other text fails the query."""

    def to_map(members: Column) -> Column:
        numbers = members["number"]
        return when(
            forall(numbers, lambda number: number.isNotNull()),
            map_from_arrays(members["name"], numbers.cast("array<double>")),
        ).otherwise(raise_error("not a JSON object of numbers"))

    return evaluate_once(number_members(text), to_map)


def parse_typed_members(
    text: Column | str, members: Sequence[tuple[str, str]]
) -> Column:
    """Parse the given top-level ``(name, type)`` members into a struct, or null for non-objects.

    A ``string`` member must be a JSON string. Any other must be a JSON number written in a form
    valid for its type: ``1.0`` is not a valid ``bigint``. Mismatched members are null.
    """

    def convert(marked: Column, data_type: str) -> Column:
        if data_type == "string":
            return _extract_string_value(marked)
        return _extract_number_text(marked).try_cast(data_type)

    fields = ", ".join(f"{quote_identifier(' ' + name)}: string" for name, _ in members)
    return evaluate_once(
        parse_strict(_tag_scalars(as_column(text)), f"struct<{fields}>"),
        lambda parsed: when(
            parsed.isNotNull(),
            struct(
                *[
                    convert(parsed[" " + name], data_type).alias(name)
                    for name, data_type in members
                ]
            ),
        ),
    )


def listed_strings(text: Column | str) -> Column:
    """Return the string elements of a JSON array, or a JSON string as a single-element array.

    Any other input returns an empty array.
    """
    marked = _tag_scalars(as_column(text))
    elements = coalesce(
        parse_strict(marked, "array<string>"), array(parse_strict(marked, "string"))
    )
    return array_compact(transform(elements, _extract_string_value))

"""Strict CSV parsing (RFC 4180) of whole files using native Spark expressions.

Spark's CSV reader silently repairs bad quoting and can only fail an entire scan. Here each file is
validated independently within its task, so rejecting one needs no shuffle and affects no others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from millrace.functions.columns import as_column, evaluate_once

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_HEADER = r"\A\x{FEFF}?+" + _RECORD
_WHOLE_FILE = rf"{_HEADER}(?:\r?\n{_RECORD})*+\z"
_WHOLE_NUMBER = r"\A *[+-]?\d+ *\z"

# Matches the next record after the header. On bad quoting, the remainder yields one empty record.
_NEXT_RECORD = rf"\G(?:{_HEADER})?+(?!(?:\r?\n)?\z)(?:\r?\n({_RECORD})|(?s:.+))"


def convert_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null on failure. Fractions are never truncated."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return when(text.rlike(_WHOLE_NUMBER), value)
    return value


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def _validate_record(raw_fields: Column, schema: StructType) -> Column:
    values, cast_failures = [], [lit(False)]
    for position, field in enumerate(schema):
        text = get(raw_fields, position)
        value = convert_field(text, field.dataType)
        values.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            cast_failures.append(text.isNotNull() & value.isNull())
    error = when(size(raw_fields) != len(schema), "wrong_field_count").when(
        reduce(or_, cast_failures), "bad_value"
    )
    return struct(struct(*values).alias("record"), error.alias("problem"))


def parse_csv(text: Column | str, schema: StructType) -> Column:
    """Parse a whole CSV file into ``struct<records, problem, bad_record_no>``.

    The header is skipped and fields map to ``schema`` by position. An empty field is null if
    unquoted and an empty string if quoted. Any invalid record makes ``records`` null and sets
    ``problem`` to ``bad_quoting``, ``wrong_field_count`` or ``bad_value``. The last two also set
    ``bad_record_no``.
    """
    text = as_column(text)

    def parse_line(line: Column) -> Column:
        matches = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
        fields = when(line.contains('"'), matches).otherwise(split(line, ","))
        return evaluate_once(
            transform(fields, _unquote),
            lambda raw_fields: _validate_record(raw_fields, schema),
        )

    def build_result(parsed: Column) -> Column:
        first_error = get(array_compact(parsed["problem"]), 0)
        return struct(
            when(first_error.isNull(), parsed["record"]).alias("records"),
            when(parsed.isNull(), "bad_quoting")
            .otherwise(first_error)
            .alias("problem"),
            array_position(parsed["problem"], first_error)
            .cast("int")
            .alias("bad_record_no"),
        )

    def parse_lines(lines: Column) -> Column:
        has_valid_quoting = ~array_contains(lines, "") | text.rlike(_WHOLE_FILE)
        return when(has_valid_quoting, transform(lines, parse_line))

    return evaluate_once(
        evaluate_once(regexp_extract_all(text, lit(_NEXT_RECORD), 1), parse_lines),
        build_result,
    )

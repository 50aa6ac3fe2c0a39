"""String formatting for reports, object names, templates and requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import quote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    concat,
    date_add,
    floor,
    lit,
    replace,
    url_encode,
    when,
)

from millrace.functions.columns import as_column, is_finite

# Up to 15 digits with no redundant trailing zero. No shorter decimal parses to the same double.
_SHORTEST_DECIMAL_PATTERN = r"\A-?(?=.{3,16}\z)\d+\.(?:0|\d*[1-9])\z"


def ds(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(day).cast("date").cast("string")


def ds_compact(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(ds(day), lit("-"))


def ds_add(day: Column | str, days: int) -> Column:
    """Add ``days`` to a date and format the result as ``yyyy-MM-dd``."""
    return ds(date_add(as_column(day), days))


def snapshot_name(base_path: str, prefix: str, day: Column | str) -> Column:
    """Build the snapshot object name ``<base_path>/<prefix>_yyyyMMdd.parquet``."""
    return concat(
        lit(f"{base_path.rstrip('/')}/{prefix}_"), ds_compact(day), lit(".parquet")
    )


def format_amount(amount: Column | str, label: str = "") -> Column:
    """Format a double's exact value to two decimals (round half to even), prefixed by ``label``.

    ``format_number`` uses a double's shortest representation, which loses the cents of very large
    values. Multiples of 2**32 are therefore split off and added back using decimal arithmetic.
    """
    amount = as_column(amount)
    modulus = 2**32
    magnitude = F.abs(amount)
    high_part = floor(magnitude / modulus).cast("decimal(19,0)") * lit(modulus).cast(
        "decimal(10,0)"
    )
    low_part = call_function("format_number", magnitude % modulus, lit("0.00")).cast(
        "decimal(12,2)"
    )
    sign = when(amount < 0, "-").otherwise("")
    return concat(lit(label), sign, (high_part + low_part).cast("string"))


def _format_positional(numbers: pa.Array) -> pa.Array:
    formatted = [
        np.format_float_positional(x, trim="0") for x in numbers.drop_null().to_numpy()
    ]
    nulls = pa.nulls(len(numbers), pa.string())
    return pc.replace_with_mask(
        nulls, numbers.is_valid(), pa.array(formatted, pa.string())
    )


def shortest_decimal(number: Column | str) -> Column:
    """Format a finite double as the shortest string that round-trips, without an exponent.

    Java only guarantees the shortest representation from version 19, so values that cannot be
    confirmed as shortest fall back to a Python UDF.
    """
    number = as_column(number)
    native_text = when(
        number.cast("string").rlike(_SHORTEST_DECIMAL_PATTERN), number.cast("string")
    )
    fallback_input = when(native_text.isNull() & is_finite(number), number)
    return coalesce(
        native_text, arrow_udf(_format_positional, "string")(fallback_input)
    )


def request_url(
    base_url: str, parameters: Mapping[str, Column | str | Sequence[str]]
) -> Column:
    """Append a URL-encoded query string to ``base_url``. Return null if any parameter is null.

    Each value is a string column, a literal, or a list of literals to join with commas.
    """
    parts = [lit(base_url)]
    for name, value in parameters.items():
        if not isinstance(value, Column):
            value = lit(value if isinstance(value, str) else ",".join(value))
        separator = "?" if len(parts) == 1 and "?" not in base_url else "&"
        parts += [lit(f"{separator}{quote_plus(name)}="), url_encode(value)]
    return concat(*parts)

"""DuckDB equivalents of the column expressions, used in the SQL that cross-checks each query."""


def utc_date(instant: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({instant}))::DATE"


def week_start(day: str) -> str:
    """Return SQL for the Sunday on or before a date."""
    return f"({day} - dayofweek({day})::INT)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, with microsecond precision."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def strict_json(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is strict JSON, and to null otherwise.

    DuckDB's own validation accepts NaN and trailing commas.
    """
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[}}\]]')"
    )
    return f"(CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END)"


def strict_json_object(text: str) -> str:
    """Return a SQL predicate that checks whether ``text`` is exactly one strict JSON object."""
    return f"coalesce(json_type({strict_json(text)}) = 'OBJECT', false)"

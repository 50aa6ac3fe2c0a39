"""Request building and response validation for the hourly air quality API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    exists,
    from_json,
    lit,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from millrace.functions.columns import is_finite
from millrace.functions.formats import request_url, shortest_decimal
from millrace.functions.strict_json import parse_strict
from millrace.functions.times import parse_time
from millrace.operators.ranking import latest_per_group
from millrace.operators.reshape import (
    arrays_to_rows,
    have_equal_lengths,
    select_measures,
    with_computed_once,
)
from millrace.session import materialize
from millrace.sources.datasets import MEASURES
from millrace.sources.http import has_body_expr

SERVICE_URL = "https://air.example/v1/air-quality"

SNAPSHOT_KEY = ("location_id", "logical_date")
FETCH_ORDER = ("fetched_at", "response_id")

_BODY_SCHEMA = "struct<hourly: struct<time: array<string>, {}>>".format(
    ", ".join(f"{measure}: array<double>" for measure in MEASURES)
)


def build_request_urls(
    locations: DataFrame,
    service_url: str = SERVICE_URL,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build each location's request ``url``, or null if a coordinate is missing or not finite."""
    query_params = {
        "latitude": shortest_decimal("latitude"),
        "longitude": shortest_decimal("longitude"),
        "hourly": measures,
        "timezone": "UTC",
    }
    return locations.select(
        "location_id", request_url(service_url, query_params).alias("url")
    )


def _extract_hourly_fields(body: Column) -> Column:
    """Extract the fields of ``hourly`` as a map of JSON strings, regardless of their types."""
    return from_json(body, "hourly map<string, string>")["hourly"]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add typed ``hourly`` arrays to valid responses and a ``problem`` code to invalid ones.

    ``body`` is retained only for invalid responses, so that it can be quarantined.
    """
    body = col("body")
    hourly = col("_parsed.hourly")
    timestamps = col("_times")
    measure_arrays = [hourly[measure] for measure in MEASURES]
    extrema = array(
        *[
            agg_fn(values)
            for values in measure_arrays
            for agg_fn in (array_min, array_max)
        ]
    )
    null_measures = array_compact(
        array(
            *[
                when(values.isNull(), name)
                for name, values in zip(MEASURES, measure_arrays)
            ]
        )
    )
    # Parsing with the schema cannot distinguish null fields from missing ones, or malformed JSON
    # from type mismatches. Only these ambiguous responses are parsed a second time.
    has_explicit_null = (size(null_measures) > 0) & arrays_overlap(
        null_measures, map_keys(_extract_hourly_fields(body))
    )
    parse_error = when(
        parse_strict(body, "map<string, string>").isNull(), "not_a_json_object"
    )
    validation_error = (
        when(~has_body_expr(), "request_failed")
        .when(col("_parsed").isNull(), parse_error.otherwise("wrong_type"))
        .when(timestamps.isNull(), "no_times")
        .when(has_explicit_null, "wrong_type")
        .when(~have_equal_lengths([timestamps, *measure_arrays]), "ragged_arrays")
        .when(exists(timestamps, lambda ts: ts.isNull()), "bad_time")
        .when(exists(extrema, lambda value: ~is_finite(value)), "not_finite")
    )
    df = with_computed_once(responses, "_parsed", parse_strict(body, _BODY_SCHEMA))
    df = with_computed_once(df, "_times", transform(hourly["time"], parse_time))
    df = with_computed_once(df, "problem", validation_error)
    hourly_struct = struct(
        timestamps.alias("reading_time"),
        *[hourly[name].alias(name) for name in MEASURES],
    )
    return df.withColumns(
        {"hourly": when(is_usable(), hourly_struct), "body": when(~is_usable(), body)}
    ).drop("_parsed", "_times")


def is_usable() -> Column:
    """Return a predicate that is true for responses that passed validation."""
    return col("problem").isNull()


def get_unusable_responses(validated_df: DataFrame) -> DataFrame:
    """Return the invalid responses to quarantine, with their ``body`` and ``problem``."""
    return validated_df.filter(~is_usable()).drop("hourly")


def explode_hourly_readings(
    validated_df: DataFrame, keep_cols: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Explode each valid response into one row per hour.

    ``keep_cols`` may include ``entry_no``, the reading's position in the response.
    """
    exploded_df = arrays_to_rows(validated_df, "hourly", position="entry_no")
    return select_measures(exploded_df, [*keep_cols, "reading_time"], MEASURES)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome: ``snapshot``, ``superseded`` or its validation error."""
    validated_df = materialize(
        validate_responses(responses).select(
            "response_id",
            *SNAPSHOT_KEY,
            "fetched_at",
            "problem",
            array_size("hourly.reading_time").alias("hours"),
        )
    )
    latest_df = latest_per_group(
        validated_df.filter(is_usable()), SNAPSHOT_KEY, FETCH_ORDER
    )
    outcome = coalesce("problem", "won", lit("superseded"))
    return validated_df.join(
        latest_df.select("response_id", lit("snapshot").alias("won")),
        "response_id",
        "left",
    ).select("response_id", *SNAPSHOT_KEY, outcome.alias("outcome"), "hours")

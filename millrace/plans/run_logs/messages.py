"""Log message analysis: error summaries, error clustering and frequent message templates."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    size,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    translate,
    trim,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import evaluate_once
from millrace.operators.components import group_by_shared_traits
from millrace.operators.lookup import lookup_join
from millrace.operators.ranking import latest_per_group
from millrace.operators.reshape import with_computed_once
from millrace.operators.routing import route_rows
from millrace.plans.run_logs.attempts import RECORD_KEY, is_error
from millrace.session import materialize

FAILURE_KEY = ("error_type", "message", "frame_file", "frame_line", "frame_name")
_PATTERN_KEY = ("error_type", "wording", "frame_file", "frame_name")

# Matches the variable parts of a message: quoted values and tokens containing a digit or slash.
_VARIABLE_TOKEN_PATTERN = (
    r"""(?<!\w)'[^']*+'|"[^"]*+"|“[^”]*+”|(?<!\S)[^\s\d/]*+[\d/]\S*+"""
)

# Minimum word count for two messages to match despite differing in one word.
_MIN_FUZZY_MATCH_WORDS = 4

# Merge the per-partition sketches in this many groups, so no single Spark task reads them all.
_SUMMARY_GROUPS = 256


def classify_records(logs: DataFrame) -> DataFrame:
    """Route each record to ``killed``, ``failed`` or ``routine``."""
    rules = [(col("signal_name").isNotNull(), "killed"), (is_error(), "failed")]
    return route_rows(logs, rules, default="routine")


def _find_frequent_candidates(
    hashed: DataFrame, inverse_support: int
) -> tuple[list[int], int]:
    """Return the candidate heavy hitters in ``hash`` and the total row count.

    The candidates include every hash found in at least ``1 / inverse_support`` of the rows, since
    such a hash must also meet that threshold in at least one group of partitions. A group's sketch
    overcounts by less than half the threshold, so it yields at most ``2 * inverse_support`` hashes.
    """
    top_k = expr(
        f"approx_top_k(hash, {2 * inverse_support}, {16 * inverse_support})"
    ).alias("commonest")
    bucketed = hashed.withColumn("group", spark_partition_id() % _SUMMARY_GROUPS)
    groups = bucketed.groupBy("group").agg(top_k, count("*").alias("size"))
    frequent = F.filter(
        "commonest", lambda entry: entry["count"] * inverse_support >= col("size")
    )
    candidates = array_distinct(flatten(collect_list(frequent["item"])))
    return groups.agg(candidates, zeroifnull(F.sum("size"))).first()


def find_frequent_messages(logs: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return exact counts for templates that cover at least ``1 / inverse_support`` of records.

    A template is a message with each digit sequence replaced by ``#``. A first pass uses fixed-size
    sketches guaranteed to contain every frequent template, so rare templates are never shuffled.
    """
    templates = with_computed_once(
        logs, "template", regexp_replace("event_text", "[0-9]+", "#")
    )
    hashed = templates.withColumn("hash", xxhash64("template"))
    candidates, total = _find_frequent_candidates(hashed, inverse_support)
    return (
        hashed.filter(col("hash").isin(candidates))
        .groupBy("template")
        .agg(count("*").alias("records"))
        .filter(col("records") * inverse_support >= total)
    )


def _explode_failures(logs: DataFrame, exceptions: Column) -> DataFrame:
    """Explode each error record's ``exceptions``, falling back to its signal if there are none."""
    has_detail = col("position").isNotNull()
    frame = try_element_at("exception.frames", lit(-1))
    record_key = (
        ("file_path", "record_no", "dag_id")
        if "file_path" in logs.columns
        else RECORD_KEY
    )

    def get_exception_field(field: str, fallback: str) -> Column:
        return when(has_detail, col("exception")[field]).otherwise(col(fallback))

    return (
        logs.filter(is_error())
        .select("*", posexplode_outer(exceptions).alias("position", "exception"))
        .select(
            *record_key,
            "position",
            "ts",
            get_exception_field("exc_type", "signal_name").alias("error_type"),
            get_exception_field("exc_value", "event_text").alias("message"),
            frame["filename"].alias("frame_file"),
            frame["lineno"].alias("frame_line"),
            frame["name"].alias("frame_name"),
        )
        .distinct()
    )


def _aggregate_failures(failures: DataFrame) -> DataFrame:
    return failures.groupBy(*FAILURE_KEY).agg(
        count("*").alias("failures"),
        count_distinct("dag_id").alias("dag_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def summarize_errors(logs: DataFrame) -> DataFrame:
    """Count failures, including chained causes, by type or signal, message and innermost frame."""
    return _aggregate_failures(_explode_failures(logs, col("error_detail")))


def _leave_one_out_hashes(message: Column) -> Column:
    """Return an array of hashes of ``message``, each omitting one word.

    Two messages share a hash if they differ in at most one word. Each hash is computed in constant
    time by XORing one word out of the full hash, so long messages need no truncation.
    """

    def leave_one_out(word_hashes: Column) -> Column:
        full_hash = aggregate(
            word_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )
        partial_hashes = evaluate_once(
            full_hash, lambda full: transform(word_hashes, lambda x: full.bitwiseXOR(x))
        )
        return when(
            size(word_hashes) >= _MIN_FUZZY_MATCH_WORDS, partial_hashes
        ).otherwise(array(full_hash))

    words = split(message, r"\s+")
    hashes = transform(words, lambda word, position: xxhash64(position, word))
    return evaluate_once(hashes, leave_one_out)


def _build_match_keys(variants: DataFrame) -> DataFrame:
    """Build the match keys that link each failure pattern (``item``) to others of the same type."""
    patterns = variants.groupBy("item", *_PATTERN_KEY).agg(
        F.sum("failures").alias("failures")
    )
    has_frame = col("frame_name").isNotNull()
    has_words = col("wording").rlike(r"\p{L}")
    frame_key = when(has_frame, xxhash64("frame_file", "frame_name")).otherwise(
        col("item")
    )
    message_keys = when(has_words, _leave_one_out_hashes(col("wording"))).otherwise(
        array()
    )
    links = patterns.withColumn("link", explode(array_append(message_keys, frame_key)))

    # With no words or stack frame, fall back to the most common frame for that type and message.
    without_words = patterns.filter(~has_words).withColumn("link", xxhash64("wording"))
    most_common = latest_per_group(
        without_words.filter(has_frame), ["error_type", "wording"], ["failures", "item"]
    )
    fallback_links = most_common.union(without_words.filter(~has_frame))
    return links.union(fallback_links).select(
        "item", xxhash64("error_type", "link").alias("trait")
    )


def cluster_error_families(logs: DataFrame) -> DataFrame:
    """Cluster failure root causes into families, returning one row per variant with its family.

    A failure's root cause is its last exception. Variants of the same type are linked if they were
    raised in the same function, or if their messages differ in at most one word after masking
    numbers, paths and quoted values. Families are the connected components of these links.
    ``family`` holds the error type and the family's most frequent masked message.
    """
    lowercased = translate(
        coalesce("message", lit("")), ascii_uppercase, ascii_lowercase
    )
    masked_message = trim(regexp_replace(lowercased, _VARIABLE_TOKEN_PATTERN, "*"))
    root_causes = _aggregate_failures(
        _explode_failures(logs, F.slice("error_detail", -1, 1))
    )
    pattern_id = xxhash64(to_json(struct(*_PATTERN_KEY)))
    variants = materialize(
        root_causes.withColumn("wording", masked_message).withColumn("item", pattern_id)
    )
    clustered = lookup_join(
        variants,
        group_by_shared_traits(_build_match_keys(variants)),
        ["item"],
        stored=True,
    )
    family_name = concat_ws(": ", "error_type", nullif("wording", lit("")))
    families = (
        clustered.groupBy("label", family_name.alias("family"))
        .agg(F.sum("failures").alias("failures"))
        .groupBy("label")
        .agg(
            F.max(struct("failures", "family"))["family"].alias("family"),
            F.sum("failures").alias("family_failures"),
        )
    )
    return lookup_join(clustered, families, ["label"]).select(
        col("label").alias("family_id"),
        "family",
        "family_failures",
        *root_causes.columns,
    )

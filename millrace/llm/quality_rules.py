"""Document quality filtering with threshold rules learned from labelled text statistics.

Statistics and rules are built-in Spark expressions, so evaluation takes one scan and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.functions.columns import evaluate_once
from millrace.llm.decision_list import DecisionList, learn_decision_list
from millrace.llm.tables import labelled_sample, repartition_small_input
from millrace.llm.text import WORD_PATTERN

# The base rule rejects documents with too few words or too high a percentage of repeated words.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_exclamations",
]


def _slice_from(values: Column, offset: int, count: Column) -> Column:
    return F.slice(values, offset + 1, count)


def _may_have_repeats(words: Column) -> Column:
    """Check for duplicate window hashes, built by doubling the width. Has no false negatives."""

    def double_width(hashes: Column, width: int) -> Column:
        count = size(hashes) - width
        return zip_with(
            _slice_from(hashes, 0, count),
            _slice_from(hashes, width, count),
            lambda a, b: xxhash64(a, b),
        )

    hashes = evaluate_once(
        evaluate_once(double_width(words, 1), lambda h2: double_width(h2, 2)),
        lambda h4: double_width(h4, 4),
    )
    return size(array_distinct(hashes)) < size(words) - WINDOW_WORDS + 1


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of windows that occur more than once."""
    count = size(words) - WINDOW_WORDS + 1
    zipped = arrays_zip(
        *(_slice_from(words, n, count).alias(f"w{n}") for n in range(WINDOW_WORDS))
    )

    def with_position(window: Column, pos: Column) -> Column:
        window_text = concat_ws(" ", *(window[f"w{n}"] for n in range(WINDOW_WORDS)))
        return struct(window_text.alias("window"), pos.alias("at"))

    def find_duplicates(windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(windows, i - 1).window, get(windows, i + 1).window
            )

        return F.filter(windows, is_duplicate)["at"]

    return sort_array(
        evaluate_once(sort_array(transform(zipped, with_position)), find_duplicates)
    )


def _count_repeated_words(words: Column) -> Column:
    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(WINDOW_WORDS))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(
            _may_have_repeats(words),
            evaluate_once(_repeated_window_starts(words), count_covered),
        )
        .otherwise(0)
    )


def _count_ascii(text: Column, characters: str) -> Column:
    stripped = text
    for character in characters:
        stripped = replace(stripped, lit(character))
    return octet_length(text) - octet_length(stripped)


def _count_range(text: Column, char_range: str) -> Column:
    return octet_length(regexp_replace(text, f"[^{char_range}]+", ""))


def text_counts(text: Column) -> Column:
    """Return a struct of the ``COUNT_COLUMNS`` for a text. All counts are 0 for null text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts ``#*$%&|<>`` characters.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those duplicating an earlier
    line. ``n_repeat_words`` counts words covered by eight-word windows that occur more than once.
    """

    def compute_counts(parts: Column) -> Column:
        text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        counts = [
            size(words),
            length(concat_ws("", words)),
            _count_ascii(text, "#*$%&|<>"),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            _count_range(text, "A-Z"),
            _count_range(text, "0-9"),
            _count_ascii(text, "!"),
        ]
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, counts)
            )
        )

    text = normalized = coalesce(text, lit(""))
    for whitespace in "\t\n\x0b\x0c\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    words = array_remove(split(normalized, " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        struct(text.alias("text"), words.alias("words"), lines.alias("lines")),
        compute_counts,
    )


def rule_statistics() -> dict[str, Column]:
    """Return the statistics available to rules, as expressions over ``COUNT_COLUMNS``."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    return {
        "words": col("n_words").cast("double"),
        "word_length": safe_ratio("word_chars", "n_words"),
        "line_length": safe_ratio("n_words", "n_lines"),
        "symbol_share": safe_ratio("n_symbols", "word_chars"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "exclamation_share": safe_ratio("n_exclamations", "word_chars"),
        "duplicate_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "repeat_share": safe_ratio("n_repeat_words", "n_words"),
    }


def with_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``base_failed``, replacing existing columns with those names."""
    # Use a generator so Spark does not inline the whole expression into each downstream filter.
    counted = docs.drop(*COUNT_COLUMNS).select(
        "*", inline_outer(array(text_counts(col("text"))))
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counted.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DecisionList:
    """Learn rules that reject low-quality documents missed by the base rule.

    ``labels(doc_id, quality)`` marks low quality with 0. At most ``max_examples`` labelled
    documents are used. Without labels, the decision list is empty.
    """
    statistics = rule_statistics()
    sample = labelled_sample(
        docs.select("doc_id", "text"), labels, "quality", max_examples
    )
    examples = with_counts(sample).filter("NOT base_failed")
    rows = sorted(
        examples.select("doc_id", "label", array(*statistics.values())).collect()
    )
    return learn_decision_list(
        list(statistics), [row[2] for row in rows], [not row.label for row in rows]
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, the first ``rule`` rejecting the row, and ``kept``.

    Null or empty text has no words and fails the base rule. Each row is evaluated independently on
    its full text. Other columns are preserved unless their names collide with the new ones.
    """
    evaluated = with_counts(repartition_small_input(docs)).withColumn(
        "rule", rules.first_match(rule_statistics())
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())

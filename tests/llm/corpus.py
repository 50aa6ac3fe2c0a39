"""Synthetic documents for the tests."""

import random
import re

from millrace.llm.text import WORD_PATTERN
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row owner d label score kept rule digest n_words n_tokens token_ids removed_spans lang_pred "
    "license component_id content others piece count"
).split()


def generate_text(seed, n_words, alphabet="aeioubdgklmnprst"):
    """Generate ``n_words`` random words of two to eight letters, separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng.random(), rng.randrange(2)
        ).split()
    return " ".join(words)


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def lowered_words(text):
    return [word.encode().lower() for word in split_words(text)]


def make_documents_df(spark, texts):
    """Create a three-partition DataFrame of texts with sequential doc IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


EDGE_CASE_ROWS = [
    (0, None, None, None, None),
    (1, "", "en", "a", 0),
    (2, " \t\n\x0b\x0c\r", "en", None, 6),
    (3, "One", None, "a", 3),
    (4, "oNE", "en", "a", None),
    (5, "É é İ 🚚\x00  1<|endoftext|>", "en", "b", -1),
    (None, generate_text("no id", 120), "en", "a", 1),
    (None, generate_text("no id either", 30), "en", "a", 1),
    (6, generate_text("twice", 120), "en", "a", 1),
    (6, generate_text("twice", 120), "en", "a", 1),
    (7, generate_text("one id", 120), "en", "a", 1),
    (7, generate_text("two texts", 120), "en", "a", 1),
    (-(2**63), generate_text("long", 60_000), "en", "a", 2**62),
    (2**63 - 1, "x" * 300_000, "en", "a", 1),
    (8, "ab cd\n" * 20_000, "en", "a", 1),
]


def make_edge_case_documents_df(spark):
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with extra columns to test name collisions."""
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_empty_documents_df(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)

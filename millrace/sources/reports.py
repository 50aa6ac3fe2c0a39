"""Write human-readable text reports and model evaluation scores."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from millrace.functions.columns import as_column
from millrace.sources.outputs import replace_output

log = logging.getLogger(__name__)


def write_report(df: DataFrame, line_col: Column | str, path: str) -> None:
    """Overwrite the text files in ``path`` with one line per non-null value of ``line_col``."""
    replace_output(df.select(as_column(line_col).alias("line")).dropna(), path, "text")


def report_scores(scores_df: DataFrame, path: str) -> None:
    """Write a model's single row of held-out scores to ``path`` and log it."""
    saved_df = replace_output(scores_df, path)
    if log.isEnabledFor(logging.INFO):
        log.info("held-out scores in %s: %s", path, saved_df.first().asDict())

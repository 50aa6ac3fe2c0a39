"""Window functions for groups that may be too large for one task.

A standard window sends an entire group to a single task. Here the table is sorted globally, which
Spark distributes evenly regardless of key skew, and split into fixed-size slices. Windows run
within each slice, and the small state needed from earlier slices is computed at their boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    monotonically_increasing_id,
    shiftright,
    struct,
    zeroifnull,
)

from millrace.functions.columns import as_column, quote_identifiers
from millrace.operators.ranking import top_n_per_group
from millrace.operators.totals import sum_or_zero
from millrace.session import materialize

_POSITION = "_position"
_SLICE = "_slice"


class OrderedGroups:
    """``rows`` grouped by ``keys``, with each group sorted by ``order``, nulls first.

    Keys must not be null. The constructor eagerly materializes the sorted rows in the shared work
    directory. Each slice has at most ``2 ** slice_bits`` rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_bits: int = 16,
    ) -> None:
        self._keys = list(keys)
        self._columns = quote_identifiers(rows.columns)
        self._slice_rows = 2**slice_bits
        sorted_df = rows.orderBy(*quote_identifiers([*keys, *order]))
        # Positions depend on the sort's partitioning, so materialize them to keep them stable.
        numbered = materialize(
            sorted_df.withColumn(_POSITION, monotonically_increasing_id())
        )
        self._rows = numbered.withColumn(_SLICE, shiftright(_POSITION, slice_bits))
        self._in_slice = Window.partitionBy(_SLICE, *quote_identifiers(keys)).orderBy(
            _POSITION
        )
        self._in_group = Window.partitionBy(*quote_identifiers(keys))

    def with_previous(self, value_col: str, n: int, output_col: str) -> DataFrame:
        """Add ``output_col``: the group's previous ``n`` values of ``value_col``, oldest first."""
        # Wrap values in a struct to preserve nulls, which collect_list would otherwise drop.
        collected = collect_list(struct(as_column(value_col).alias("value")))

        def add_lookback(df: DataFrame, window) -> DataFrame:
            return df.withColumn(
                output_col, collected.over(window.rowsBetween(-n, -1))["value"]
            )

        is_head = col(_POSITION) % self._slice_rows < n
        tails = top_n_per_group(
            self._rows.filter(~is_head), [_SLICE], [desc(_POSITION)], n
        )
        boundary_rows = self._rows.filter(is_head).unionByName(tails.drop("place"))
        heads = add_lookback(boundary_rows, self._in_group.orderBy(_POSITION)).filter(
            is_head
        )
        remaining_rows = add_lookback(self._rows, self._in_slice).filter(~is_head)
        return heads.unionByName(remaining_rows).drop(_POSITION, _SLICE)

    def with_sums_before(self, sums: Mapping[str, Column]) -> DataFrame:
        """Add a per-group running total for each entry in ``sums``, excluding the current row."""
        carry_cols = {name: f"_carried_{index}" for index, name in enumerate(sums)}
        prior_slices = self._in_group.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_rows = self._in_slice.rowsBetween(Window.unboundedPreceding, -1)
        # Only groups continuing from an earlier slice have a carry-over: at most one per slice.
        carry_df = (
            self._rows.groupBy(_SLICE, *quote_identifiers(self._keys))
            .agg(
                *[
                    sum_or_zero(value).alias(carry_cols[name])
                    for name, value in sums.items()
                ]
            )
            .withColumns(
                {
                    carry: F.sum(carry).over(prior_slices)
                    for carry in carry_cols.values()
                }
            )
            .dropna()
        )
        totals = {
            name: zeroifnull(carry_cols[name])
            + zeroifnull(F.sum(value).over(prior_rows))
            for name, value in sums.items()
        }
        joined = self._rows.join(carry_df, [_SLICE, *self._keys], "left")
        return joined.withColumns(totals).select(
            *self._columns, *quote_identifiers(sums)
        )

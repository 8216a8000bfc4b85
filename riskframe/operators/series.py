"""Skew-resistant window operations over ordered series of any length.

A standard window processes an entire series in one task. This module splits hot series into slices (see
``skew``), evaluates the window within each slice, and passes the minimum required state between slices:

* bounded frames use overlap rows copied from the end of the previous slice;
* running sums and null filling use one summary row per slice.

Without hot series, the overhead is one count and one small sample, followed by a single standard window.
The input is therefore read more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.expressions import (
    ColumnNames,
    ascending,
    to_column,
    names,
    quote_identifier,
)
from riskframe.operators.dedupe import top_n_per_key
from riskframe.operators.skew import (
    SliceBoundaries,
    has_null_key,
    key_hash,
    slice_series,
    sort_key,
)

_SLICE_COL = "__slice"
_OVERLAP_COL = "__borrowed"
_SLICE_KEY_COL = "__slice_key"


class SeriesWindow:
    """A window over a DataFrame, partitioned into series by ``keys`` and ordered by ``order_by``, nulls last.

    ``order_by`` should be unique within a series. Rows with a null in any key column belong to no series unless
    ``null_is_key`` is set. Pass ``short=True`` if no key, including null, can have many rows, for example with
    one row per month. This skips skew detection and lets later steps on the same keys reuse the shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: ColumnNames,
        order_by: ColumnNames,
        *,
        null_is_key: bool = False,
        short: bool = False,
    ):
        self.df = df
        self.keys = names(keys)
        self.order_by = names(order_by)
        self._short = short
        self._is_member = F.lit(True) if null_is_key else ~has_null_key(self.keys)
        if not self.order_by:
            raise ValueError("A series needs at least one column to order by")

    def looking_back(
        self, lookback: int, build_exprs: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> DataFrame:
        """Add the columns ``build_exprs`` defines over an ordered window, using at most ``lookback`` preceding rows."""
        slices = self._slices(min_rows=lookback)
        sliced_df = self._with_slice(slices).withColumn(_OVERLAP_COL, F.lit(False))
        if slices.count > 1 and lookback > 0:
            hot_series_df = sliced_df.filter(slices.is_cut & self._is_member)
            overlap_df = top_n_per_key(
                hot_series_df,
                [*self.keys, _SLICE_COL],
                self._descending(),
                lookback,
                "__age",
            ).drop("__age")
            sliced_df = sliced_df.unionByName(
                overlap_df.withColumns(
                    {_SLICE_COL: F.col(_SLICE_COL) + 1, _OVERLAP_COL: F.lit(True)}
                )
            )
        output_exprs = build_exprs(self._in_slice().orderBy(*ascending(self.order_by)))
        return (
            sliced_df.withColumns(self._members_only(output_exprs))
            .filter(~F.col(_OVERLAP_COL))
            .drop(_SLICE_COL, _OVERLAP_COL)
        )

    def running_sums(
        self, sums: Mapping[str, Column], totals: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add cumulative ``sums`` through the current row, and ``totals`` over the entire series.

        Nulls are ignored, and a sum is null if all of its inputs are null.
        """
        totals = totals or {}
        slices = self._slices()
        sliced_df = self._with_slice(slices)
        asc_window = self._in_slice().orderBy(*ascending(self.order_by))
        running_frame = asc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = asc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        output_exprs = {
            name: F.sum(value).over(running_frame) for name, value in sums.items()
        }
        output_exprs |= {
            name: F.sum(value).over(full_frame) for name, value in totals.items()
        }
        if slices.count == 1:
            return sliced_df.withColumns(self._members_only(output_exprs)).drop(
                _SLICE_COL
            )

        carry_cols = {name: f"__carried_{i}" for i, name in enumerate(output_exprs)}
        sliced_df = self._with_other_slices_sums(
            sliced_df, slices, sums, totals, carry_cols
        )
        for name, local_sum in output_exprs.items():
            carry_sum = F.col(carry_cols[name])
            output_exprs[name] = (
                F.coalesce(local_sum + carry_sum, local_sum, carry_sum)
                if name in sums
                else F.coalesce(carry_sum, local_sum)
            )
        if not self.keys:
            sliced_df = sliced_df.repartitionById(slices.count, _SLICE_COL)
        return sliced_df.withColumns(self._members_only(output_exprs)).drop(
            _SLICE_COL, *carry_cols.values()
        )

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each series, as a bigint.

        Without keys, the entire DataFrame is one series and the output partitions are globally ordered.
        """
        return self.running_sums({name: F.lit(1)})

    def filled(self, columns: Sequence[str]) -> DataFrame:
        """Backward fill nulls within each series, then forward fill any that remain."""
        slices = self._slices()
        sliced_df = self._with_slice(slices)
        # Spark recomputes a frame ending at unboundedFollowing for every row, so use a running frame in reverse order.
        desc_window = self._in_slice().orderBy(*self._descending())
        bfill_frame = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # For trailing nulls, the forward fill value is the last non-null value of the entire series.
        fill_candidates = {
            name: [
                F.last(to_column(name), True).over(bfill_frame),
                F.first(to_column(name), True).over(full_frame),
            ]
            for name in columns
        }
        carry_cols = {name: f"__carried_{i}" for i, name in enumerate(columns)}
        if slices.count > 1:
            sliced_df = self._with_neighbour_values(sliced_df, slices, carry_cols)
            for name, carry_col in carry_cols.items():
                fill_candidates[name].insert(1, F.col(carry_col))
        fill_exprs = {
            name: F.when(self._is_member, F.coalesce(*fill_candidates[name])).otherwise(
                to_column(name)
            )
            for name in columns
        }
        return sliced_df.withColumns(fill_exprs).drop(_SLICE_COL, *carry_cols.values())

    def _with_other_slices_sums(
        self,
        sliced_df: DataFrame,
        slices: SliceBoundaries,
        sums: Mapping[str, Column],
        totals: Mapping[str, Column],
        carry_cols: Mapping[str, str],
    ) -> DataFrame:
        """Add to each slice the ``sums`` over preceding slices and the ``totals`` over all slices of its series."""
        asc_window = self._across_slices().orderBy(_SLICE_COL)
        preceding_frame = asc_window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = asc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_aggs = [
            F.sum(value).alias(carry_cols[name])
            for name, value in {**sums, **totals}.items()
        ]
        frames = {
            carry_col: preceding_frame if name in sums else full_frame
            for name, carry_col in carry_cols.items()
        }
        carry_exprs = [
            F.sum(carry_col).over(frame).alias(carry_col)
            for carry_col, frame in frames.items()
        ]
        return self._with_slice_summaries(sliced_df, slices, slice_aggs, carry_exprs)

    def _with_neighbour_values(
        self,
        sliced_df: DataFrame,
        slices: SliceBoundaries,
        carry_cols: Mapping[str, str],
    ) -> DataFrame:
        """Add to each slice the first non-null value in later slices, falling back to the last one in its series."""
        order_key = sort_key(self.order_by)
        desc_window = self._across_slices().orderBy(F.desc(_SLICE_COL))
        bfill_frame = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_aggs, carry_exprs = [], []
        for name, carry_col in carry_cols.items():
            value = to_column(name)
            non_null_order = F.when(value.isNotNull(), order_key)
            slice_aggs += [
                F.min_by(value, non_null_order).alias(f"{carry_col}_first"),
                F.max_by(value, non_null_order).alias(f"{carry_col}_last"),
            ]
            fill_value = F.coalesce(
                F.last(f"{carry_col}_first", True).over(bfill_frame),
                F.first(f"{carry_col}_last", True).over(full_frame),
            )
            carry_exprs.append(fill_value.alias(carry_col))
        return self._with_slice_summaries(sliced_df, slices, slice_aggs, carry_exprs)

    def _with_slice_summaries(
        self,
        sliced_df: DataFrame,
        slices: SliceBoundaries,
        slice_aggs: Sequence[Column],
        carry_exprs: Sequence[Column],
    ) -> DataFrame:
        slice_key = F.struct(*map(to_column, self.keys), F.col(_SLICE_COL))
        summaries_df = (
            sliced_df.filter(slices.is_cut & self._is_member)
            .groupBy(*map(quote_identifier, self.keys), _SLICE_COL)
            .agg(*slice_aggs)
            .select(slice_key.alias(_SLICE_KEY_COL), *carry_exprs)
        )
        # Safe to broadcast: at most two summaries per slice boundary, and the boundary count is capped at any input size.
        return sliced_df.join(
            F.broadcast(summaries_df), slice_key == F.col(_SLICE_KEY_COL), "left"
        ).drop(_SLICE_KEY_COL)

    def _slices(self, min_rows: int = 1) -> SliceBoundaries:
        return (
            SliceBoundaries.uncut()
            if self._short
            else slice_series(self.df, self.keys, self.order_by, min_rows)
        )

    def _with_slice(self, slices: SliceBoundaries) -> DataFrame:
        # Rows outside any series do not depend on adjacent rows, so salt them to avoid skew on the null key.
        salt = F.pmod(key_hash(self.order_by), F.lit(2**31 - 1)).cast("int")
        return self.df.withColumn(
            _SLICE_COL, F.when(self._is_member, slices.number).otherwise(salt)
        )

    def _members_only(self, exprs: Mapping[str, Column]) -> dict[str, Column]:
        return {name: F.when(self._is_member, value) for name, value in exprs.items()}

    def _in_slice(self) -> WindowSpec:
        return (
            self._across_slices()
            if self._short
            else Window.partitionBy(*map(to_column, self.keys), F.col(_SLICE_COL))
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*map(to_column, self.keys))

    def _descending(self) -> list[Column]:
        return [F.desc_nulls_first(quote_identifier(name)) for name in self.order_by]

"""Window features per entity: lags, rolling and expanding statistics, and gap filling.

Frames are row-based, not time-based. NaN is treated as null; nulls count toward the frame size but are not
aggregated. ``outputs`` maps each output column name to its source column. Set ``short`` when no series is
long to skip hot key detection.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.expressions import ColumnNames, names
from riskframe.operators.cleaning import nullify_nans, null_if_nan
from riskframe.operators.series import SeriesWindow

Statistic = Literal["sum", "mean"]
DEFAULT_MIN_PERIODS = 3


def _finalize_statistic(
    statistic: Statistic, total: Column, n_values: Column, min_periods: int
) -> Column:
    if statistic not in ("sum", "mean"):
        raise ValueError(f"Unknown statistic {statistic!r}; use 'sum' or 'mean'")
    value = (
        F.coalesce(total, F.lit(0))
        if statistic == "sum"
        else F.try_divide(total, n_values)
    )
    return F.when(n_values >= min_periods, value)


def rolling(
    df: DataFrame,
    statistic: Statistic,
    outputs: Mapping[str, str],
    keys: ColumnNames,
    order_by: ColumnNames,
    window: int,
    min_periods: int = DEFAULT_MIN_PERIODS,
    *,
    short: bool = False,
) -> DataFrame:
    """Add a sum or mean over ``window`` rows ending at the current row; null with fewer than ``min_periods`` values."""
    if window < 1 or min_periods > window:
        raise ValueError(
            f"A window of {window} rows cannot hold {max(min_periods, 1)} values"
        )
    values = {name: null_if_nan(df, source) for name, source in outputs.items()}

    def build_columns(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(1 - window, Window.currentRow)
        return {
            name: _finalize_statistic(
                statistic,
                F.sum(value).over(frame),
                F.count(value).over(frame),
                min_periods,
            )
            for name, value in values.items()
        }

    return SeriesWindow(df, keys, order_by, short=short).looking_back(
        window - 1, build_columns
    )


def trailing_mean(
    df: DataFrame,
    outputs: Mapping[str, str],
    keys: ColumnNames,
    order_by: ColumnNames,
    window: int,
) -> DataFrame:
    """Add a rolling mean with ``min_periods=1``, so it starts at the first value of a series."""
    return rolling(df, "mean", outputs, keys, order_by, window, min_periods=1)


def expanding(
    df: DataFrame,
    statistic: Statistic,
    outputs: Mapping[str, str],
    keys: ColumnNames,
    order_by: ColumnNames,
    min_periods: int = DEFAULT_MIN_PERIODS,
) -> DataFrame:
    """Add a cumulative sum or mean per series; null with fewer than ``min_periods`` values."""
    sum_inputs, output_exprs = {}, {}
    for i, (name, source) in enumerate(outputs.items()):
        value = null_if_nan(df, source)
        sum_inputs |= {
            f"__total_{i}": value,
            f"__count_{i}": value.isNotNull().cast("int"),
        }
        output_exprs[name] = _finalize_statistic(
            statistic, F.col(f"__total_{i}"), F.col(f"__count_{i}"), min_periods
        )
    return (
        SeriesWindow(df, keys, order_by)
        .running_sums(sum_inputs)
        .withColumns(output_exprs)
        .drop(*sum_inputs)
    )


def lag_column_names(name: str, depth: int) -> list[str]:
    """Return the column names that ``with_lags`` adds for one source column, smallest lag first."""
    return [f"{name}_{offset}" for offset in range(1, depth + 1)]


def with_lags(
    df: DataFrame,
    columns: ColumnNames,
    keys: ColumnNames,
    order_by: ColumnNames,
    depth: int,
    *,
    for_next_row: bool = False,
    short: bool = False,
) -> DataFrame:
    """Add lag columns ``x_1`` to ``x_<depth>`` for each column x, where ``x_n`` is the value n rows earlier.

    With ``for_next_row``, lags are relative to the next row of the series, so ``x_1`` is the current row's x.
    """
    min_offset = 0 if for_next_row else 1

    def build_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            lag_col: F.lag(null_if_nan(df, name), offset).over(window_spec)
            for name in names(columns)
            for offset, lag_col in enumerate(
                lag_column_names(name, depth), start=min_offset
            )
        }

    return SeriesWindow(df, keys, order_by, short=short).looking_back(
        min_offset + depth - 1, build_columns
    )


def backfill_then_forward_fill(
    df: DataFrame,
    columns: ColumnNames,
    keys: ColumnNames,
    order_by: ColumnNames,
    *,
    short: bool = False,
) -> DataFrame:
    """Fill nulls with the next non-null value, falling back to the previous one. Never fills across series."""
    columns = names(columns)
    return SeriesWindow(nullify_nans(df, columns), keys, order_by, short=short).filled(
        columns
    )

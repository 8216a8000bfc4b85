"""Clean multiple columns in a single projection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from riskframe.expressions import ColumnNames, to_column, names, quote_identifier
from riskframe.functions.missing import ALL_NULL_MARKERS, nan_to_null, sentinel_to_null
from riskframe.functions.scales import recode


def _can_be_nan(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FloatType | DoubleType)


def null_if_nan(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, preserving its type."""
    return nan_to_null(name) if _can_be_nan(df, name) else to_column(name)


def null_if_nan_sql(df: DataFrame, name: str) -> str:
    """Return the SQL expression equivalent to ``null_if_nan``."""
    return (
        f"nanvl({quote_identifier(name)}, NULL)"
        if _can_be_nan(df, name)
        else quote_identifier(name)
    )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *[
            f"{expressions.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        ]
    )


def _is_marker_sql(name: str, markers: Iterable[str]) -> str:
    markers_sql = ", ".join(
        "'" + marker.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for marker in markers
    )
    return f"{quote_identifier(name)} IN ({markers_sql})" if markers_sql else "false"


def nullify_nans(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (all columns by default)."""
    return replace_columns(
        df,
        {
            name: null_if_nan_sql(df, name)
            for name in (df.columns if columns is None else names(columns))
        },
    )


def nullify_missing(
    df: DataFrame,
    markers: Sequence[str] = ALL_NULL_MARKERS,
    count_as: str | None = None,
) -> DataFrame:
    """Replace NaN and strings that exactly match one of ``markers`` with null in every column.

    If ``count_as`` is set, add a column of that name with the number of markers found in each row.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    expressions = {name: null_if_nan_sql(df, name) for name in df.columns}
    expressions |= {
        name: f"if({_is_marker_sql(name, markers)}, NULL, {quote_identifier(name)})"
        for name in string_columns
    }
    if count_as:
        indicator_exprs = [
            f"if({_is_marker_sql(name, markers)}, 1, 0)" for name in string_columns
        ]
        df = df.withColumn(count_as, F.expr(" + ".join(indicator_exprs) or "0"))
    return replace_columns(df, expressions)


def nullify_sentinels(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    """Replace each listed column's sentinel value with null."""
    return df.withColumns(
        {name: sentinel_to_null(name, sentinel) for name, sentinel in sentinels.items()}
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN in each listed column with its fill value."""
    return df.withColumns(
        {
            name: F.coalesce(null_if_nan(df, name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def replace_values(
    df: DataFrame, replacements: Mapping[str, Mapping[object, object]]
) -> DataFrame:
    """Recode columns using ``{column: {old: new}}``. Replacements do not chain, and unmapped values are unchanged."""
    return df.withColumns(
        {name: recode(name, mapping) for name, mapping in replacements.items()}
    )


def compute_snapshot_deltas(
    df: DataFrame,
    measures: ColumnNames,
    offsets: Sequence[int],
    keep_snapshots: bool = False,
) -> DataFrame:
    """Convert snapshot columns ``x_<offset>`` into the first snapshot and deltas ``x_d1``, ``x_d2``, ...

    Each delta is an older snapshot minus the first, treating missing values as 0. Unless ``keep_snapshots`` is set,
    missing values in the first snapshot are also filled with 0 and the older snapshots are dropped.
    """
    current_exprs = {}
    delta_exprs = []
    columns_to_drop = []
    for measure in names(measures):
        snapshot_columns = [f"{measure}_{offset}" for offset in offsets]
        current_expr, *prior_exprs = [
            f"coalesce({null_if_nan_sql(df, name)}, 0)" for name in snapshot_columns
        ]
        delta_exprs += [
            f"{prior_expr} - {current_expr} AS {quote_identifier(f'{measure}_d{i}')}"
            for i, prior_expr in enumerate(prior_exprs, start=1)
        ]
        if not keep_snapshots:
            current_exprs[snapshot_columns[0]] = current_expr
            columns_to_drop += snapshot_columns[1:]
    return replace_columns(
        df.selectExpr("*", *delta_exprs).drop(*columns_to_drop), current_exprs
    )

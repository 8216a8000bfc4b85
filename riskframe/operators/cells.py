"""Unpivot a wide DataFrame to one row per cell, so a single scan and aggregation cover all its columns.

Values are stored in typed columns to avoid casting numbers to strings for comparison:

* ``number``: any numeric value, as a double;
* ``whole``: the exact value of an integer;
* ``text``: any value other than an integer or a double, as a string.

All three are null for a null or NaN cell. Sorting by ``VALUE_COLUMNS`` matches each source column's sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, NumericType

from riskframe.expressions import array_literal, quote_identifier, create_literal_df
from riskframe.operators.cleaning import null_if_nan_sql
from riskframe.operators.skew import task_group

VALUE_COLUMNS = ("number", "whole", "text")
HAS_VALUE_SQL = "number IS NOT NULL OR text IS NOT NULL"

_SLOTS = {
    "number": ("double", lambda data_type: isinstance(data_type, NumericType)),
    "whole": ("bigint", lambda data_type: isinstance(data_type, IntegralType)),
    "text": (
        "string",
        lambda data_type: not isinstance(data_type, IntegralType | DoubleType),
    ),
}


def cells(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per cell: ``by``, ``column_no`` (zero-based index into ``columns``) and the value columns."""
    array_exprs, value_exprs = [], []
    for slot, (sql_type, accepts_type) in _SLOTS.items():
        matching_columns = [
            name for name in columns if accepts_type(df.schema[name].dataType)
        ]
        if not matching_columns:
            value_exprs.append(f"CAST(NULL AS {sql_type}) AS {slot}")
            continue
        index_by_name = {name: i for i, name in enumerate(matching_columns)}
        values_sql = ", ".join(
            f"CAST({null_if_nan_sql(df, name)} AS {sql_type})"
            for name in matching_columns
        )
        indices_sql = ", ".join(str(index_by_name.get(name, -1)) for name in columns)
        array_exprs.append(f"array({values_sql}) AS __{slot}")
        value_exprs.append(
            f"get(__{slot}, array({indices_sql})[__column_no]) AS {slot}"
        )
    column_no_expr = (
        f"explode(slice(sequence(0, {len(columns)}), 1, {len(columns)})) AS __column_no"
    )
    return (
        df.selectExpr(*map(quote_identifier, by), *array_exprs)
        .selectExpr("*", column_no_expr)
        .selectExpr(
            *map(quote_identifier, by), "__column_no AS column_no", *value_exprs
        )
    )


def frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each value per column, including null, as ``n_rows``. Hot values are combined map-side."""
    return (
        cells(df, columns, by)
        .groupBy(*map(quote_identifier, by), "column_no", *VALUE_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )


def column_name(columns: Sequence[str]) -> Column:
    """Look up the column name for ``column_no``."""
    return F.get(array_literal(list(columns), "array<string>"), "column_no").alias(
        "column_name"
    )


def cell_as_string() -> Column:
    """Cast a cell's value to a string, matching the output of ``column_as_string``."""
    return F.expr("coalesce(text, string(whole), string(number + 0))")


def column_as_string(df: DataFrame, name: str) -> Column:
    """Cast a column to a string. Adding zero to doubles normalizes -0.0 to 0.0."""
    is_double = isinstance(df.schema[name].dataType, DoubleType)
    return F.expr(f"string({null_if_nan_sql(df, name)}{' + 0' if is_double else ''})")


def join_column_names(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, adding a row of nulls for each column without results."""
    names_df = create_literal_df(
        results_df.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return names_df.join(results_df, "column_no", "left").drop("column_no")


def partial_aggregates(
    df: DataFrame, columns: Sequence[str], input_template: str, agg_template: str
) -> DataFrame:
    """Compute a bounded number of partial aggregates per ``column_no`` for the caller to merge.

    ``input_template`` is SQL that derives the aggregation input from a column's ``{value}``. ``agg_template`` lists
    named, fixed-size aggregates over that ``{input}``. All columns are aggregated in a single scan, so individual
    cells are never shuffled and no single task merges the output of all the others.
    """
    if not columns:
        raise ValueError("There are no columns to aggregate")
    input_exprs = [
        f"{input_template.format(value=null_if_nan_sql(df, name))} AS input_{i}"
        for i, name in enumerate(columns)
    ]
    struct_exprs = [
        f"struct({i} AS column_no, {agg_template.format(input=f'input_{i}')})"
        for i in range(len(columns))
    ]
    return (
        df.select(task_group().alias("task_group"), *map(F.expr, input_exprs))
        .groupBy("task_group")
        .agg(F.expr(f"array({', '.join(struct_exprs)}) AS columns"))
        .selectExpr("inline(columns)")
    )

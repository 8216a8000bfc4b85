"""Column-level operators: role inference, renaming, per-column transformations and downcasting."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from riskframe.expressions import ColumnNames, to_column, names, quote_identifier
from riskframe.operators.cells import cells
from riskframe.operators.cleaning import replace_columns

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT32_MAX = 3.4028234663852886e38


def get_string_columns(df: DataFrame, exclude: ColumnNames = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in names(exclude)
    ]


def get_numeric_columns(df: DataFrame, exclude: ColumnNames = ()) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in names(exclude)
    ]


def infer_column_roles(
    df: DataFrame, exclude: ColumnNames = (), ordinal: ColumnNames = ()
) -> dict[str, str]:
    """Classify each column as excluded, ordinal, nominal, numerical or other, based on its data type.

    Only string columns can be ordinal.
    """
    roles = dict.fromkeys(df.columns, "other")
    roles |= dict.fromkeys(get_numeric_columns(df), "numerical")
    roles |= {
        name: "ordinal" if name in names(ordinal) else "nominal"
        for name in get_string_columns(df)
    }
    return roles | {name: "excluded" for name in names(exclude) if name in roles}


def select_by_role(
    df: DataFrame,
    roles: Mapping[str, str],
    include_roles: ColumnNames,
    keep: ColumnNames = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by the columns whose role is in ``include_roles``."""
    selected_columns = [
        name for name, role in roles.items() if role in names(include_roles)
    ]
    return df.selectExpr(
        *map(quote_identifier, dict.fromkeys([*names(keep), *selected_columns]))
    )


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped or reused."""
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def apply_per_column(
    df: DataFrame,
    func: Callable[[Column], Column],
    columns: ColumnNames | None = None,
    keep: ColumnNames = (),
    stacked: bool = False,
) -> DataFrame:
    """Apply ``func`` to each column independently, in one pass. It may be an aggregate if ``keep`` is empty.

    Results retain their source column names and follow the ``keep`` columns. If ``stacked`` is set, they are
    unpivoted to one row of ``column_name`` and ``cell_value`` per result.
    """
    keep = names(keep)
    columns = (
        [name for name in df.columns if name not in keep]
        if columns is None
        else names(columns)
    )
    result_df = df.select(
        *map(quote_identifier, keep),
        *[func(to_column(name)).alias(name) for name in columns],
    )
    if stacked:
        return result_df.unpivot(
            [*map(quote_identifier, keep)],
            [*map(quote_identifier, columns)],
            "column_name",
            "cell_value",
        )
    return result_df


@dataclass(frozen=True)
class DowncastSpec:
    """The narrowest type for a numeric column and the observed value range it is based on."""

    column_name: str
    old_type: str
    new_type: str
    min_value: float | None
    max_value: float | None


def plan_downcast(df: DataFrame) -> list[DowncastSpec]:
    """Find the narrowest type that strictly contains the value range of each integer or floating-point column."""
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, IntegralType | FloatType | DoubleType)
    ]
    cells_df = cells(df, [field.name for field in fields])
    ranges = dict(
        cells_df.groupBy("column_no")
        .agg(F.array(F.min("number"), F.max("number")))
        .collect()
    )
    plan = []
    for column_no, field in enumerate(fields):
        min_value, max_value = ranges.get(column_no, (None, None))
        old_type = field.dataType.simpleString()
        new_type = (
            old_type
            if min_value is None
            else _narrowest_type(
                isinstance(field.dataType, IntegralType), min_value, max_value
            )
        )
        plan.append(DowncastSpec(field.name, old_type, new_type, min_value, max_value))
    return plan


def _narrowest_type(is_integral: bool, min_value: float, max_value: float) -> str:
    if not is_integral:
        return "float" if max(-min_value, max_value) < _FLOAT32_MAX else "double"
    candidate_types = (
        name
        for name, bits in _INTEGER_BITS.items()
        if -(2 ** (bits - 1)) < min_value and max_value < 2 ** (bits - 1) - 1
    )
    return next(candidate_types, "bigint")


def downcast(df: DataFrame, plan: list[DowncastSpec] | None = None) -> DataFrame:
    """Cast numeric columns to the types in ``plan``, which defaults to the result of ``plan_downcast``."""
    plan = plan_downcast(df) if plan is None else plan
    return replace_columns(
        df,
        {
            spec.column_name: f"CAST({quote_identifier(spec.column_name)} AS {spec.new_type})"
            for spec in plan
        },
    )

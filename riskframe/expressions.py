"""Helpers for building expressions over arbitrarily named columns and creating small literal DataFrames.

Operators that touch hundreds of columns build their expressions as SQL strings, because each
``Column`` method call is a JVM round trip, whereas a whole SQL string is parsed in a single call.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnOrName = Column | str
ColumnNames = str | Iterable[str]


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing dots, spaces and leading digits."""
    return "`" + name.replace("`", "``") + "`"


def to_column(value: ColumnOrName) -> Column:
    """Return the column with this exact name. A ``Column`` is returned unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def names(value: ColumnNames) -> list[str]:
    """Normalize a column name or an iterable of names to a list."""
    return [value] if isinstance(value, str) else list(value)


def ascending(order_by: ColumnNames) -> list[Column]:
    """Build sort expressions in the library's standard order: ascending, nulls last."""
    return [F.asc_nulls_last(quote_identifier(name)) for name in names(order_by)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of per reference or inner-loop iteration."""
    return F.transform(F.array(value), body)[0]


def array_literal(values: Iterable, array_type: str) -> Column:
    """Build an array literal of any length in one JVM round trip. Spark constant-folds the JSON parsing."""
    return F.from_json(
        F.lit(json.dumps(list(values))), array_type, {"mode": "FAILFAST"}
    )


def map_literal(entries: Mapping[str, Any], value_type: str) -> Column:
    """Build a map literal with string keys."""
    return F.map_from_arrays(
        array_literal(entries, "array<string>"),
        array_literal(entries.values(), f"array<{value_type}>"),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a literal DataFrame for settings and reports. Spark knows its size and scans it without a job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema)),
        spark_schema,
    )


def deduplicate_names(column_names: Iterable[str]) -> list[str]:
    """Append ``_2``, ``_3``, ... to duplicate names, comparing case-insensitively as Spark does."""
    unique_names: dict[str, str] = {}
    for name in column_names:
        candidate, suffix = name, 1
        while candidate.upper().casefold() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.upper().casefold()] = candidate
    return list(unique_names.values())

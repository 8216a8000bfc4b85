"""Helpers for setting up test data and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.skew import MIN_SLICE_ROWS_SETTING
from riskframe.workspace import get_application_folder

TABLES = (
    "policies",
    "vehicles",
    "persons",
    "renewals",
    "churn_scores",
    "bureau_months",
    "landing_lines",
)
NAN = float("nan")

_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def get_data_folder(scale: str) -> str:
    """Return the sample data folder for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(
    folder: str, tables: Sequence[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each of ``tables`` in ``folder``."""
    connection = duckdb.connect()
    for table_name in tables:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override session settings and restore them when the context exits."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def lower_hot_key_threshold(spark: SparkSession, min_slice_rows: int = 20):
    """Temporarily lower the hot key threshold so that small tables exercise the skew-handling code paths."""
    return settings(spark, {MIN_SLICE_ROWS_SETTING: min_slice_rows})


def values(df: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect one column into a list, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_latest_output_folder(spark: SparkSession, label: str) -> Path:
    """Return this application's most recently modified output folder for ``label``."""
    return max(
        Path(get_application_folder(spark)).glob(f"{label}-*"),
        key=lambda folder: folder.stat().st_mtime_ns,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def rank_auc(labels, scores) -> float:
    """Compute the ROC AUC from the rank sum of the positive examples."""
    is_positive = pd.Series(list(labels)) == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    rank_sum = pd.Series(list(scores)).rank()[is_positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def _order(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _sorted_rows(rows: DataFrame | list) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=_order
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, folder: str, tables: Sequence[str] = TABLES
) -> None:
    """Assert that a DataFrame matches the schema and rows of a DuckDB query over the tables in ``folder``."""
    connection = connect_duckdb(folder, tables)
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert actual.dtypes == [
        (name, _SPARK_TYPES[data_type]) for name, data_type, *_ in expected_schema
    ]
    assert_rows_equal(actual, connection.execute(sql).fetchall())

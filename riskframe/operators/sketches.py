"""Approximate profiles from mergeable sketches. Each scans once and shuffles only a fixed-size summary per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import ColumnNames, names
from riskframe.operators.cells import column_name, join_column_names, partial_aggregates
from riskframe.operators.columns import get_numeric_columns, get_string_columns
from riskframe.operators.profile import QUARTILES

# The count error of a frequent-items sketch tracking k items is at most this factor times rows / k.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_distinct_profile(
    df: DataFrame, columns: ColumnNames | None = None, precision: int = 14
) -> DataFrame:
    """Return each column's exact ``n_values`` and a HyperLogLog estimate of ``n_distinct``.

    The sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    """
    columns = df.columns if columns is None else names(columns)
    hash_sql = "if({value} IS NULL, NULL, xxhash64({value}))"
    agg_sql = f"count({{input}}) AS n, hll_sketch_agg({{input}}, {precision}) AS sketch"
    estimate_sql = (
        "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n)) AS n_distinct"
    )
    merged_df = (
        partial_aggregates(df, columns, hash_sql, agg_sql)
        .groupBy("column_no")
        .agg(F.sum("n").alias("n_values"), F.expr(estimate_sql))
    )
    return join_column_names(merged_df, columns).fillna(0)


def approx_quartiles(
    df: DataFrame, columns: ColumnNames | None = None, sketch_size: int = 8192
) -> DataFrame:
    """Return each numeric column's exact count, min and max, and approximate quartiles without interpolation.

    At the default size, the KLL sketch's rank standard error is 0.014% of the rows, so 0.1% is a safe tolerance.
    """
    quantiles = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    columns = get_numeric_columns(df) if columns is None else names(columns)
    merged_df = (
        partial_aggregates(
            df,
            columns,
            "double({value})",
            f"kll_sketch_agg_double({{input}}, {sketch_size}) AS sketch",
        )
        .groupBy("column_no")
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
        .filter("n_values > 0")
    )
    quantile_exprs = [
        f"kll_sketch_get_quantile_double(sketch, {probability}D) AS {name}"
        for name, probability in quantiles.items()
    ]
    return join_column_names(
        merged_df.selectExpr("column_no", "n_values", *quantile_exprs), columns
    ).fillna(0, "n_values")


def heavy_hitters(
    df: DataFrame, columns: ColumnNames | None = None, share: float = 0.01
) -> DataFrame:
    """Return the frequent values of each string column with their estimated ``n_rows``.

    Reports every value with a relative frequency of at least ``share``, and none below ``share / 2``.
    The count error is less than ``share / 4`` times the total row count.
    """
    columns = get_string_columns(df) if columns is None else names(columns)
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * 5 / share)
    agg_sql = f"count(*) AS n, approx_top_k_accumulate({{input}}, {max_items_tracked}) AS sketch"
    return (
        partial_aggregates(df, columns, "string({value})", agg_sql)
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n_all"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "column_no",
            "n_all",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (cell_value, n_rows)",
        )
        .filter(f"cell_value IS NOT NULL AND n_rows >= {0.75 * share}D * n_all")
        .select(column_name(columns), "cell_value", "n_rows")
    )

"""Deduplicate rows by key, using an explicit ordering to choose which row to keep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.expressions import ColumnNames, ascending, names, quote_identifier
from riskframe.operators.cleaning import nullify_nans
from riskframe.operators.skew import has_null_key, sort_key


def top_n_per_key(
    df: DataFrame,
    keys: ColumnNames,
    sort_exprs: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``. Null keys compare equal.

    Spark plans this as a window group limit: each map task keeps only its first ``n`` rows per key before
    the shuffle, which limits the data a hot key sends to its reducer.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quote_identifier, names(keys))).orderBy(*sort_exprs)
    )
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_key(df: DataFrame, keys: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, nulls last. Null keys compare equal."""
    return top_n_per_key(df, keys, ascending(order_by), 1, "__place").drop("__place")


def last_per_key(df: DataFrame, keys: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, preferring non-null values. Null keys compare equal."""
    sort_exprs = [F.desc_nulls_last(quote_identifier(name)) for name in names(order_by)]
    return top_n_per_key(df, keys, sort_exprs, 1, "__place").drop("__place")


def first_per_key_with_max(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    value_column: str,
    within: ColumnNames = (),
) -> DataFrame:
    """Return the first row per key in each ``within`` group, with ``value_column`` set to the max over its duplicates.

    NaN values are treated as null. Rows with a null in their key are also deduplicated, but since they may not
    refer to the same entity, the first row keeps its original value.
    """
    keys = names(keys)
    deduplicated_df = (
        nullify_nans(df, value_column)
        .groupBy(*map(quote_identifier, [*names(within), *keys]))
        .agg(
            F.min_by(F.struct("*"), sort_key(names(order_by))).alias("__first"),
            F.max(quote_identifier(value_column)).alias("__max"),
        )
        .select("__first.*", "__max")
    )
    resolved_value = F.when(
        has_null_key(keys), F.col(quote_identifier(value_column))
    ).otherwise(F.col("__max"))
    return deduplicated_df.withColumn(value_column, resolved_value).drop("__max")

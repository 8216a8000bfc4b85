"""Skew-resistant lookup joins, for data where one key accounts for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import ColumnNames, to_column, names, quote_identifier
from riskframe.operators.columns import rename_columns
from riskframe.operators.dedupe import first_per_key
from riskframe.operators.skew import find_hot_keys, key_hash

_SALT = "__salt"
_KEY = "__key"
_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    spread_by: ColumnNames,
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    *,
    like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key. Neither side needs to be small.

    Hot keys are salted with a hash of the ``spread_by`` columns, which should distinguish rows that share a key.
    Only the lookup rows for hot keys are replicated to each salt bucket. Unlike AQE skew join handling, this also
    works against an aggregated table. Spark still broadcasts the lookup table if it is small enough.

    If ``rows`` is expensive to compute, pass a proxy such as its raw source as ``like`` for hot key detection.
    Null keys match only if ``null_safe`` is set. Non-key columns on both sides get ``_x`` and ``_y`` suffixes.
    """
    on = names(on)
    if how in ("left_semi", "left_anti"):
        table = table.select(*map(quote_identifier, on))
    hot_keys = find_hot_keys(rows if like is None else like, on)
    if hot_keys:
        cast_keys = [
            to_column(name).try_cast(rows.schema[name].dataType) for name in on
        ]
        rows = rows.withColumn(
            _SALT, F.pmod(key_hash(names(spread_by)), hot_keys.parts(on)).cast("int")
        )
        table = table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), hot_keys.parts(cast_keys) - 1))
        )
        on = [*on, _SALT]
    return _join(rows, table, on, how, null_safe).drop(_SALT)


def _join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, null_safe: bool
) -> DataFrame:
    """Join ``rows`` to ``table``, keeping the columns of ``rows`` first and in their original order."""
    overlapping_cols = (set(rows.columns) & set(table.columns)) - set(on)
    rows = rename_columns(rows, {name: f"{name}_x" for name in overlapping_cols})
    table = rename_columns(table, {name: f"{name}_y" for name in overlapping_cols})
    output_cols = rows.columns + [name for name in table.columns if name not in on]
    if null_safe:
        key_struct = F.struct(*map(quote_identifier, on))
        rows, table = rows.withColumn(_KEY, key_struct), table.withColumn(
            _KEY, key_struct
        ).drop(*on)
    return rows.join(table, _KEY if null_safe else on, how).selectExpr(
        *map(quote_identifier, output_cols)
    )


def prefiltered_join(rows: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Inner join wide ``rows`` to a narrow table that matches a minority of them. Neither side needs to be small.

    Broadcasts a bounded-size, single-hash Bloom filter of the keys in ``keys_df`` to drop most unmatched rows
    before the shuffle. The join then removes the false positives. ``keys_df`` is read twice.
    """
    if rows.schema[on].dataType != keys_df.schema[on].dataType:
        return rows.join(keys_df, on)
    word_index = F.expr(
        f"pmod(shiftright(xxhash64({quote_identifier(on)}), 6), {_FILTER_WORDS})"
    )
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({quote_identifier(on)}) & 63))")
    bloom_filter_df = keys_df.groupBy(word_index.alias("__word")).agg(
        F.bit_or(bit_mask).alias("__bits")
    )
    may_match = (word_index == F.col("__word")) & (
        F.col("__bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bloom_filter_df), may_match, "left_semi").join(
        keys_df, on
    )


def join_with_fallback_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, str],
    prefer: ColumnNames,
    spread_by: ColumnNames,
    *,
    matched_by: str = "matched_by",
    recover_keys: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to at most one ``table`` row, using the row's first non-null join key.

    ``keys`` maps columns of ``rows`` to columns of ``table`` in priority order. A non-null key with no match does
    not fall back to the next key. Multiple matches are deduplicated to the first by ``prefer``. The ``matched_by``
    column holds the name of the table column that matched. ``recover_keys`` fills null keys from the matched row.

    The table is unpivoted to one entry per key, so a single equi-join handles any number of keys.
    See ``lookup_join`` for ``spread_by`` and ``like``.
    """
    matched_key_cols = (
        {left_key: f"__found_{i}" for i, left_key in enumerate(keys)}
        if recover_keys
        else {}
    )
    key_structs = [
        F.struct(
            F.lit(name).alias("__kind"), to_column(name).cast("string").alias("__value")
        )
        for name in keys.values()
    ]
    exploded_df = table.select("*", F.inline(F.array(*key_structs))).filter(
        F.col("__value").isNotNull()
    )
    lookup_df = (
        first_per_key(exploded_df, ["__kind", "__value"], prefer)
        .withColumns(
            {matched_by: F.col("__kind")}
            | {
                temp_col: to_column(keys[left_key])
                for left_key, temp_col in matched_key_cols.items()
            }
        )
        .drop(*[name for name in keys.values() if name in rows.columns])
    )
    join_keys = {
        "__kind": F.coalesce(
            *[
                F.when(to_column(left_key).isNotNull(), right_key)
                for left_key, right_key in keys.items()
            ]
        ),
        "__value": F.coalesce(
            *[to_column(left_key).cast("string") for left_key in keys]
        ),
    }
    like = rows if like is None else like
    joined_df = lookup_join(
        rows.withColumns(join_keys),
        lookup_df,
        list(join_keys),
        spread_by,
        like=like.withColumns(join_keys),
    )
    filled_keys = {
        left_key: F.coalesce(to_column(left_key), F.col(temp_col))
        for left_key, temp_col in matched_key_cols.items()
    }
    return joined_df.withColumns(filled_keys).drop(
        "__kind", "__value", *matched_key_cols.values()
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

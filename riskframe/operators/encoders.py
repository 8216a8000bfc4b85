"""Encoders that are fitted on data.

Each ``fit_*`` function returns a regular DataFrame with a ``column_name`` column, which can be saved like any
other table. The matching transform needs only that table, so it also works on new data. Fitting scans the input
once for all columns. Persist a fitted table before applying it, because applying it reads it more than once.

``outputs`` maps each output column name to its source column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import (
    ColumnNames,
    to_column,
    map_literal,
    names,
    create_literal_df,
)
from riskframe.operators.cells import (
    HAS_VALUE_SQL,
    VALUE_COLUMNS,
    cell_as_string,
    column_name,
    column_as_string,
    frequencies,
)
from riskframe.operators.joins import lookup_join
from riskframe.operators.profile import DEFAULT_TOP_VALUES, rank_top_values
from riskframe.operators.series import SeriesWindow
from riskframe.workspace import materialize

# Placeholder categories for nulls and infrequent values.
NULL_CATEGORY = "nan"
RARE_CATEGORY = "otro"
OTHER_VALUE = "OTRO"
MIN_CATEGORY_ROWS = 100

# Per-column thresholds for inlining a mapping as a literal (entries) and for broadcasting it (bytes).
MAX_INLINE_ENTRIES = 256
MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ENTRY = 48


def fit_label_encoding(df: DataFrame, columns: ColumnNames) -> DataFrame:
    """Return ``column_name``, ``cell_value``, ``n_rows`` and ``code``, the value's 0-based index in native sort order."""
    columns = names(columns)
    counts = materialize(frequencies(df, columns).filter(HAS_VALUE_SQL), "labels")
    ranked_df = SeriesWindow(counts, "column_no", VALUE_COLUMNS).numbered("place")
    return ranked_df.select(
        column_name(columns),
        cell_as_string().alias("cell_value"),
        "n_rows",
        F.expr("place - 1 AS code"),
    )


def encode_labels(
    df: DataFrame, labels: DataFrame, outputs: Mapping[str, str], row_key: ColumnNames
) -> DataFrame:
    """Add each value's fitted code, or null for nulls and unseen values. ``row_key`` uniquely identifies a row."""
    lookups = {
        name: (source, column_as_string(df, source)) for name, source in outputs.items()
    }
    mapping_df = labels.selectExpr(
        "column_name", "cell_value AS old", "code AS new", "n_rows"
    )
    return _apply_mapping(df, mapping_df, lookups, row_key)


def decode_labels(
    df: DataFrame,
    labels: DataFrame,
    code_columns: Mapping[str, str],
    row_key: ColumnNames,
) -> DataFrame:
    """Decode codes to their original values, as strings. ``code_columns`` maps each fitted column to its code column."""
    lookups = {
        name: (name, to_column(code_col).cast("string"))
        for name, code_col in code_columns.items()
    }
    mapping_df = labels.selectExpr(
        "column_name", "string(code) AS old", "cell_value AS new", "n_rows"
    )
    return _apply_mapping(df, mapping_df, lookups, row_key)


def fit_top_values(
    df: DataFrame,
    columns: ColumnNames,
    n: int = DEFAULT_TOP_VALUES,
    include: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return ``column_name`` and ``cell_value`` for each column's ``n`` most frequent values, plus those in ``include``."""
    columns = names(columns)
    top_values_df = rank_top_values(frequencies(df, columns), n).select(
        column_name(columns), cell_as_string().alias("cell_value")
    )
    included_rows = [
        (name, value) for name, values in (include or {}).items() for value in values
    ]
    if not included_rows:
        return top_values_df
    return top_values_df.union(
        create_literal_df(
            df.sparkSession, included_rows, "column_name string, cell_value string"
        )
    ).distinct()


def apply_top_values(
    df: DataFrame,
    kept: DataFrame,
    outputs: Mapping[str, str],
    keep_nulls: bool = True,
    other: str = OTHER_VALUE,
) -> DataFrame:
    """Replace values that are not in ``kept`` with ``other``. Nulls are also replaced unless ``keep_nulls`` is set."""
    top_value_rows = (
        kept.collect()
    )  # Safe to collect: only a few values per column, regardless of input size.
    output_exprs = {}
    for name, source in outputs.items():
        string_value = column_as_string(df, source)
        is_top_value = string_value.isin(
            [row.cell_value for row in top_value_rows if row.column_name == source]
        )
        output_exprs[name] = F.when(
            is_top_value | string_value.isNull() if keep_nulls else is_top_value,
            string_value,
        ).otherwise(other)
    return df.withColumns(output_exprs)


def fit_category_encoding(
    df: DataFrame,
    columns: ColumnNames,
    min_rows: int = MIN_CATEGORY_ROWS,
    null_as: str = NULL_CATEGORY,
    rare_as: str = RARE_CATEGORY,
) -> DataFrame:
    """Return ``column_name``, ``cell_value``, ``n_rows``, ``category`` and ``code`` for each distinct value.

    Nulls are treated as ``null_as``. Values in fewer than ``min_rows`` rows are grouped into the ``rare_as`` category;
    every other value is its own category. Codes are assigned per column in lexicographic order, starting at 0.
    """
    columns = names(columns)
    strings_df = df.select(
        *[
            F.coalesce(column_as_string(df, name), F.lit(null_as)).alias(name)
            for name in columns
        ]
    )
    category = F.when(F.col("n_rows") >= min_rows, F.col("text")).otherwise(rare_as)
    counts = frequencies(strings_df, columns).withColumn("category", category)
    values_df = counts.select(
        column_name(columns), F.col("text").alias("cell_value"), "n_rows", "category"
    )
    values_df = materialize(values_df, "categories")
    category_counts = values_df.groupBy("column_name", "category").agg(
        F.sum("n_rows").alias("n_rows")
    )
    codes_df = (
        SeriesWindow(category_counts, "column_name", "category")
        .numbered("place")
        .withColumn("code", F.expr("int(place - 1)"))
    )
    is_rare = F.col("category") == rare_as
    frequent_df = codes_df.filter(~is_rare).selectExpr(
        "column_name", "category AS cell_value", "n_rows", "category", "code"
    )
    rare_codes_df = F.broadcast(codes_df.filter(is_rare).select("column_name", "code"))
    return frequent_df.unionByName(
        values_df.filter(is_rare).join(rare_codes_df, "column_name")
    )


def encode_categories(
    df: DataFrame,
    categories: DataFrame,
    outputs: Mapping[str, str],
    row_key: ColumnNames,
    null_as: str = NULL_CATEGORY,
    rare_as: str = RARE_CATEGORY,
) -> DataFrame:
    """Add fitted category codes. Rare and unseen values get the code of ``rare_as``, or null if there is none."""
    is_rare = F.col("category") == rare_as
    rare_codes = dict(
        categories.filter(is_rare).groupBy("column_name").agg(F.max("code")).collect()
    )
    mapping_df = categories.filter(~is_rare).selectExpr(
        "column_name", "cell_value AS old", "code AS new", "n_rows"
    )
    lookups = {
        name: (source, F.coalesce(column_as_string(df, source), F.lit(null_as)))
        for name, source in outputs.items()
    }
    encoded_df = _apply_mapping(df, mapping_df, lookups, row_key)
    return encoded_df.withColumns(
        {
            name: F.coalesce(to_column(name), F.lit(rare_codes.get(source)))
            for name, source in outputs.items()
        }
    )


def _apply_mapping(
    df: DataFrame,
    mapping_df: DataFrame,
    lookups: Mapping[str, tuple[str, Column]],
    row_key: ColumnNames,
) -> DataFrame:
    """For each lookup, match its key against the ``old`` values for its ``column_name`` and add the ``new`` value.

    The strategy depends on the size of each column's mapping. Small mappings are inlined as map literals, medium
    ones are broadcast, and only large ones need a shuffle join, with hot keys salted.
    """
    size_bytes = F.sum(
        F.octet_length(F.concat("old", F.col("new").cast("string"))) + _BYTES_PER_ENTRY
    )
    mapping_sizes = (
        mapping_df.groupBy("column_name")
        .agg(F.count("*").alias("n_entries"), size_bytes.alias("n_bytes"))
        .collect()
    )
    shuffle_sources = {
        row.column_name for row in mapping_sizes if row.n_bytes > MAX_BROADCAST_BYTES
    }
    join_sources = shuffle_sources | {
        row.column_name for row in mapping_sizes if row.n_entries > MAX_INLINE_ENTRIES
    }
    # Map literal lookups are linear scans, so put the most frequent values first.
    inline_rows = sorted(
        mapping_df.filter(~F.col("column_name").isin(*join_sources)).collect(),
        key=lambda row: -row.n_rows,
    )
    value_type = mapping_df.schema["new"].dataType.simpleString()

    result_df, output_exprs, temp_cols = df, {}, []
    for i, (name, (source, lookup_key)) in enumerate(lookups.items()):
        if source not in join_sources:
            entries = {
                row.old: row.new for row in inline_rows if row.column_name == source
            }
            output_exprs[name] = F.try_element_at(
                map_literal(entries, value_type), lookup_key
            )
            continue
        key_col, value_col = f"__old_{i}", f"__new_{i}"
        lookup_df = mapping_df.filter(F.col("column_name") == source).selectExpr(
            f"old AS {key_col}", f"new AS {value_col}"
        )
        if source in shuffle_sources:
            result_df = lookup_join(
                result_df.withColumn(key_col, lookup_key),
                lookup_df,
                key_col,
                row_key,
                like=df.select(lookup_key.alias(key_col)),
            )
        else:
            result_df = result_df.withColumn(key_col, lookup_key).join(
                F.broadcast(lookup_df), key_col, "left"
            )
        output_exprs[name] = F.col(value_col)
        temp_cols += [key_col, value_col]
    return result_df.withColumns(output_exprs).drop(*temp_cols)

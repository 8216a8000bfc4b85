"""Exact column profiles. NaN is treated as null, and strings are compared exactly.

Each report scans its input once, regardless of the number of columns, and never collects a column's values in
a single task. See ``sketches`` for cheaper estimates when even one shuffle of distinct values is too expensive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import (
    ColumnNames,
    ascending,
    array_literal,
    names,
    quote_identifier,
    create_literal_df,
)
from riskframe.functions.numbers import format_plain_decimal
from riskframe.functions.text import format_count_label
from riskframe.operators.cells import (
    HAS_VALUE_SQL,
    VALUE_COLUMNS,
    cell_as_string,
    column_name,
    join_column_names,
    frequencies,
)
from riskframe.operators.cleaning import null_if_nan_sql
from riskframe.operators.columns import get_numeric_columns, get_string_columns
from riskframe.operators.dedupe import top_n_per_key
from riskframe.operators.series import SeriesWindow
from riskframe.workspace import materialize

DEFAULT_TOP_VALUES = 6
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def _resolve_columns(df: DataFrame, columns: ColumnNames | None) -> list[str]:
    return df.columns if columns is None else names(columns)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``, ``n_columns`` and ``column_names``."""
    return df.agg(F.count("*").alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        array_literal(df.columns, "array<string>").alias("column_names"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, null count and null fraction, along with the table's shape."""
    counts_sql = ", ".join(f"count({null_if_nan_sql(df, name)})" for name in df.columns)
    counts = df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS counts")
    return counts.selectExpr(
        "n_rows", "posexplode(counts) AS (column_no, n_values)"
    ).select(
        column_name(df.columns),
        F.expr("column_no + 1 AS column_no"),
        F.lit(len(df.columns)).alias("n_columns"),
        "n_rows",
        F.expr("n_rows - n_values AS n_nulls"),
        F.expr("try_divide(n_rows - n_values, n_rows) AS null_share"),
    )


def distinct_profile(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return each column's exact distinct count as ``n_distinct``."""
    columns = _resolve_columns(df, columns)
    distinct_counts = (
        frequencies(df, columns)
        .filter(HAS_VALUE_SQL)
        .groupBy("column_no")
        .agg(F.count("*").alias("n_distinct"))
    )
    return join_column_names(distinct_counts, columns).fillna(0)


def value_counts(
    df: DataFrame,
    columns: ColumnNames,
    at_least: int = 1,
    fewer_than: int | None = None,
) -> DataFrame:
    """Return ``column_name``, ``cell_value`` and ``n_rows`` for values whose count is in the given range."""
    columns = names(columns)
    counts = (
        frequencies(df, columns)
        .filter(HAS_VALUE_SQL)
        .filter(F.col("n_rows") >= at_least)
    )
    if fewer_than is not None:
        counts = counts.filter(F.col("n_rows") < fewer_than)
    return counts.select(
        column_name(columns), cell_as_string().alias("cell_value"), "n_rows"
    )


def rank_top_values(
    counts: DataFrame, n: int, by: ColumnNames = "column_no"
) -> DataFrame:
    """Return each column's ``n`` most frequent values in ``cells.frequencies`` with rank ``place``, breaking ties by value."""
    return top_n_per_key(
        counts.filter(HAS_VALUE_SQL),
        by,
        [F.desc("n_rows"), *ascending(VALUE_COLUMNS)],
        n,
        "place",
    )


def top_values(
    df: DataFrame, columns: ColumnNames | None = None, n: int = DEFAULT_TOP_VALUES
) -> DataFrame:
    """Return ``top_1`` to ``top_<n>`` for each column, formatted as ``value (1,234)`` and padded with empty strings."""
    columns = _resolve_columns(df, columns)
    labels_df = pivot_top_values(frequencies(df, columns), n).drop(
        "top_value", "top_count"
    )
    return join_column_names(labels_df, columns).fillna("")


def categorical_domains(
    df: DataFrame, columns: ColumnNames | None = None, fewer_than: int = 200
) -> DataFrame:
    """Return the sorted ``domain_values`` of each column whose cardinality is below ``fewer_than``.

    Defaults to the string columns. Use ``value_counts`` to list domains of any size, one row per value.
    """
    columns = get_string_columns(df) if columns is None else names(columns)
    # Columns that reach the cardinality limit are excluded, so values past the limit are never needed.
    distinct_df = frequencies(df, columns).filter(HAS_VALUE_SQL)
    ranked_df = top_n_per_key(
        distinct_df, "column_no", ascending(VALUE_COLUMNS), fewer_than, "place"
    )
    sorted_values = F.sort_array(
        F.collect_list(F.struct("place", cell_as_string().alias("value")))
    )["value"]
    domains_df = join_column_names(
        ranked_df.groupBy("column_no").agg(sorted_values.alias("found")), columns
    )
    domain_values = F.coalesce("found", F.array().cast("array<string>"))
    profile_df = domains_df.select(
        "column_name",
        F.size(domain_values).alias("n_distinct"),
        domain_values.alias("domain_values"),
    )
    return profile_df.filter(F.col("n_distinct") < fewer_than)


def numeric_summary(
    df: DataFrame,
    columns: ColumnNames | None = None,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return each numeric column's count, mean, sample stddev, min, max and exact, linearly interpolated quantiles."""
    columns = get_numeric_columns(df) if columns is None else names(columns)
    counts = materialize(frequencies(df, columns), "frequencies")
    return join_column_names(
        _numeric_stats_from_counts(counts, quantiles), columns
    ).fillna(0, "n_values")


def grouped_profile(df: DataFrame, by: ColumnNames, columns: ColumnNames) -> DataFrame:
    """Return row, null and distinct counts, mean, min and max per group and numeric column. Null keys form a group."""
    by, columns = names(by), names(columns)
    keys = [*map(quote_identifier, by)]
    agg_exprs = {
        "n_rows": "sum(n_rows)",
        "n_nulls": "sum(if(number IS NULL, n_rows, 0))",
        "n_distinct": "count(number)",
        "mean_value": "sum(number * n_rows) / sum(if(number IS NULL, NULL, n_rows))",
        "min_value": "min(number)",
        "max_value": "max(number)",
    }
    profile_df = (
        frequencies(df, columns, by)
        .groupBy(*keys, "column_no")
        .agg(*_alias_exprs(agg_exprs))
    )
    return profile_df.select(*keys, column_name(columns), *agg_exprs)


def describe(
    df: DataFrame,
    columns: ColumnNames | None = None,
    top: int = DEFAULT_TOP_VALUES,
    summary: bool = True,
) -> DataFrame:
    """Return the full profile, one row per column.

    Always includes the data type, its type category in ``tipo``, and null, non-null and distinct counts. Adds the
    most frequent values unless ``top`` is 0, and the ``numeric_summary`` statistics if ``summary`` is set.
    """
    columns = _resolve_columns(df, columns)
    type_categories = dict.fromkeys(
        get_string_columns(df), "Categoria"
    ) | dict.fromkeys(get_numeric_columns(df), "Numero")
    schema_rows = [
        (
            i,
            name,
            df.schema[name].dataType.simpleString(),
            type_categories.get(name, ""),
        )
        for i, name in enumerate(columns)
    ]
    counts = materialize(frequencies(df, columns), "frequencies")
    agg_exprs = {
        "n_nulls": f"sum(if({HAS_VALUE_SQL}, 0, n_rows))",
        "null_share": f"sum(if({HAS_VALUE_SQL}, 0, n_rows)) / sum(n_rows)",
        "n_values": f"sum(if({HAS_VALUE_SQL}, n_rows, 0))",
        "n_distinct": f"count_if({HAS_VALUE_SQL})",
    }
    profile_df = (
        create_literal_df(
            df.sparkSession,
            schema_rows,
            "column_no int, column_name string, dtype string, tipo string",
        )
        .join(
            counts.groupBy("column_no").agg(*_alias_exprs(agg_exprs)),
            "column_no",
            "left",
        )
        .fillna(0, ["n_nulls", "n_values", "n_distinct"])
    )
    if top > 0:
        profile_df = profile_df.join(
            pivot_top_values(counts, top), "column_no", "left"
        ).fillna("", top_column_names(top))
    if summary:
        profile_df = profile_df.join(
            _numeric_stats_from_counts(counts, QUARTILES).drop("n_values"),
            "column_no",
            "left",
        )
    return profile_df.drop("column_no")


def _alias_exprs(exprs: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {quote_identifier(name)}") for name, sql in exprs.items()]


def top_column_names(n: int) -> list[str]:
    """Return the names of the columns that hold the ``n`` most frequent values."""
    return [f"top_{rank}" for rank in range(1, n + 1)]


def pivot_top_values(
    counts: DataFrame, n: int, by: ColumnNames = "column_no"
) -> DataFrame:
    """Pivot ``rank_top_values`` into ``value (1,234)`` columns, plus ``top_value`` and ``top_count`` for the mode."""
    display_value = F.coalesce(
        "text", F.col("whole").cast("string"), format_plain_decimal("number")
    )
    ranked_df = (
        rank_top_values(counts, n, by)
        .withColumn("shown", display_value)
        .withColumn("label", format_count_label("shown", "n_rows"))
    )
    agg_exprs = {
        name: f"max(if(place = {rank}, label, NULL))"
        for rank, name in enumerate(top_column_names(n), start=1)
    }
    agg_exprs |= {
        "top_value": "max(if(place = 1, shown, NULL))",
        "top_count": "max(n_rows)",
    }
    return ranked_df.groupBy(*names(by)).agg(*_alias_exprs(agg_exprs))


def _numeric_stats_from_counts(
    counts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute statistics from value counts, locating quantiles with a cumulative count over the sorted values."""
    cumulative_df = SeriesWindow(
        counts.filter("number IS NOT NULL"), "column_no", VALUE_COLUMNS
    ).running_sums(
        {"n_so_far": F.col("n_rows")},
        totals={"n_all": F.col("n_rows"), "total": F.expr("number * n_rows")},
    )
    squared_deviations = (
        "sum(if(n_rows = n_all, 0, n_rows * pow(number - total / n_all, 2)))"
    )
    agg_exprs = {
        "n_values": "max(n_all)",
        "mean_value": "max(total) / max(n_all)",
        "std_value": f"sqrt(try_divide({squared_deviations}, max(n_all) - 1))",
        "min_value": "min(number)",
    }
    for name, probability in quantiles.items():
        position = f"{probability}D * (n_all - 1)"
        lower = f"min(if(n_so_far > floor({position}), number, NULL))"
        upper = f"min(if(n_so_far > ceil({position}), number, NULL))"
        agg_exprs[name] = (
            f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max(({position}) % 1))"
        )
    return cumulative_df.groupBy("column_no").agg(
        *_alias_exprs(agg_exprs | {"max_value": "max(number)"})
    )

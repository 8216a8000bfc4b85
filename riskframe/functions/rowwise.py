"""Row-wise counts, sums and means over numeric columns. Null and NaN values are treated as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.expressions import to_column, quote_identifier


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree, because planning hundreds of chained additions is slow."""
    if len(terms) <= 4:
        return " + ".join(terms) or "0"
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])}) + ({_balanced_sum_sql(terms[middle:])})"
    )


def _is_missing_sql(name: str) -> str:
    return f"{quote_identifier(name)} IS NULL OR isnan({quote_identifier(name)})"


def row_null_count(columns: Sequence[str]) -> Column:
    """Count the null or NaN values in each row."""
    return F.expr(
        _balanced_sum_sql([f"int({_is_missing_sql(name)})" for name in columns])
    )


def row_non_null_count(columns: Sequence[str]) -> Column:
    """Count the values in each row that are neither null nor NaN."""
    return len(columns) - row_null_count(columns)


def row_sum(columns: Sequence[str]) -> Column:
    """Return the row-wise sum, or 0 if all values are missing. Integers are summed as bigint."""
    return F.expr(
        _balanced_sum_sql(
            [
                f"if({_is_missing_sql(name)}, 0L, {quote_identifier(name)})"
                for name in columns
            ]
        )
    )


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean, or null if all values are missing."""
    return F.try_divide(row_sum(columns), row_non_null_count(columns))


def steps_since_event(count_cols: Sequence[str]) -> Column:
    """Return the 1-based position of the first count >= 1 if all preceding counts are zero, otherwise 0."""
    case_expr = F.when(F.lit(False), 0)
    for position, name in enumerate(count_cols, start=1):
        count = to_column(name)
        case_expr = case_expr.when(count >= 1, position).when(~count.eqNullSafe(0), 0)
    return case_expr.otherwise(0)

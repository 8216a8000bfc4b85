"""Normalize missing-value markers to SQL null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.expressions import ColumnOrName, to_column

# Null markers commonly written by spreadsheets and CSV tools. Each must match the entire value.
STANDARD_NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Null markers written by the insurer's source systems. Each must match the entire value.
LOCAL_NULL_MARKERS = ("-", "ND", "nd", "na", "NO DETERMINADO", "no determinado")
ALL_NULL_MARKERS = STANDARD_NULL_MARKERS + LOCAL_NULL_MARKERS


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(to_column(value), F.lit(None))


def markers_to_null(
    text: ColumnOrName, markers: Iterable[str] = ALL_NULL_MARKERS
) -> Column:
    """Replace strings that exactly match a marker with null. Matching is case-sensitive, without trimming."""
    text = to_column(text)
    return F.when(~text.isin(*markers), text)


def sentinel_to_null(value: ColumnOrName, sentinel: object) -> Column:
    """Replace a column-specific sentinel value, such as a dummy date, with null."""
    return F.nullif(to_column(value), F.lit(sentinel))


def raise_if_unparsed(text: ColumnOrName, parsed: Column, expected: str) -> Column:
    """Return ``parsed``, failing the job on the first non-null input that could not be parsed."""
    text = to_column(text)
    message = F.concat(F.lit("Cannot read '"), text, F.lit(f"' as {expected}"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))

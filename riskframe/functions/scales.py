"""Encode and recode values using static, caller-supplied mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.expressions import ColumnOrName, to_column, map_literal


def map_to_number(text: ColumnOrName, mapping: Mapping[str, int]) -> Column:
    """Map a string to an integer, or null if unmapped. The lookup is linear, so keep the mapping small."""
    return F.try_element_at(map_literal(mapping, "int"), to_column(text))


def ordinal_encode(text: ColumnOrName, categories: Sequence[str]) -> Column:
    """Return the 0-based index of a string in ``categories``, or null if it is not found."""
    return map_to_number(
        text, {category: index for index, category in enumerate(categories)}
    )


def encode_by_prefix(
    text: ColumnOrName, prefix_levels: Mapping[str, int], increment_suffix: str
) -> Column:
    """Map a string's prefix to its level, adding 1 if it ends in ``increment_suffix``. Unknown prefixes return null."""
    text = to_column(text)
    level = F.coalesce(
        *[
            F.when(text.startswith(prefix), base_level)
            for prefix, base_level in prefix_levels.items()
        ]
    )
    return level + text.endswith(increment_suffix).cast("int")


def recode(value: ColumnOrName, replacements: Mapping[object, object]) -> Column:
    """Replace exact matches without chaining replacements, leaving other values unchanged. None represents null."""
    value = to_column(value)
    case_expr = F.when(F.lit(False), value)
    for old, new in replacements.items():
        case_expr = case_expr.when(value.eqNullSafe(F.lit(old)), F.lit(new))
    return case_expr.otherwise(value)

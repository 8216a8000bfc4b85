"""Numeric parsing, formatting and binary flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.expressions import ColumnOrName, to_column, array_literal
from riskframe.functions.missing import raise_if_unparsed, nan_to_null

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")

# Spark's built-in casts are more permissive: they also accept 'NaN', 'Infinity', '1d' and hexadecimal.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *\z"
_MAX_DOUBLE_DIGITS = 17


def is_number(text: ColumnOrName) -> Column:
    """Check whether a string is numeric: digits with an optional sign, decimal point and exponent."""
    return to_column(text).rlike(_DECIMAL_PATTERN)


def parse_double(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a double, ignoring surrounding spaces. Invalid input returns null; if ``strict``, it fails unless blank."""
    text = to_column(text)
    number = F.when(is_number(text), text.try_cast("double"))
    return (
        raise_if_unparsed(F.nullif(F.trim(text), F.lit("")), number, "a number")
        if strict
        else number
    )


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer as ``data_type``, ignoring surrounding spaces. Return null on invalid input or overflow."""
    text = to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as the given SQL type, returning null on invalid input."""
    if data_type in INTEGER_TYPES:
        return parse_integer(text, data_type)
    if data_type in FLOAT_TYPES:
        return parse_double(text).cast(data_type)
    return to_column(text).try_cast(data_type)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def threshold_flag(score: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the score is at least the threshold, otherwise 0. Null and NaN scores return 0."""
    return flag(nan_to_null(score) >= threshold)


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip decimal string, without an exponent: ``4.35``, ``12000000.0``.

    This tries every precision, so use it for report labels rather than entire tables.
    """
    number = to_column(number)
    magnitude = F.abs(number)
    formats = array_literal(
        [f"%.{precision}e" for precision in range(_MAX_DOUBLE_DIGITS)], "array<string>"
    )
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, magnitude))
    lossless = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == magnitude
    )
    digits = F.when(magnitude == float("inf"), "inf").otherwise(
        F.get(F.transform(lossless, _expand_scientific_notation), 0)
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), digits)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    point_pos = F.substring_index(scientific, "e", -1).try_cast("int") + 1
    padded = F.concat(
        F.repeat(F.lit("0"), 1 - point_pos),
        digits,
        F.repeat(F.lit("0"), point_pos + 1 - F.length(digits)),
    )
    return F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)

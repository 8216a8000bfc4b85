"""Text cleaning, tokenization and identifier normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.expressions import ColumnOrName, to_column

_TOKEN = r"[\p{L}\p{N}_]{2,}"
_PUNCTUATION = {"/": " ", "(": "", ")": "", "-": ""}


def trim_upper(text: ColumnOrName) -> Column:
    """Trim and uppercase a string, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(to_column(text))), F.lit(""))


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove parentheses and hyphens, and replace slashes with spaces."""
    # F.replace operates on bytes, whereas F.translate allocates a string for every character.
    stripped = F.make_valid_utf8(to_column(text))
    for char, replacement in _PUNCTUATION.items():
        stripped = F.replace(stripped, F.lit(char), F.lit(replacement))
    return stripped


def tokenize(text: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, after ``strip_punctuation``."""
    return F.regexp_extract_all(F.lower(strip_punctuation(text)), F.lit(_TOKEN), 0)


def zero_pad(identifier: ColumnOrName, width: int = 8) -> Column:
    """Left-pad an identifier with zeros to ``width``, after any leading sign. Longer values are not truncated."""
    text = to_column(identifier).cast("string")
    insert_pos = F.when(F.substring(text, 1, 1).isin("+", "-"), 2).otherwise(1)
    return F.overlay(text, F.repeat(F.lit("0"), width - F.length(text)), insert_pos, 0)


def composite_key(
    first: ColumnOrName, *others: ColumnOrName, separator: str = "-"
) -> Column:
    """Concatenate columns into a delimited string key, returning null if any part is null."""
    remaining_parts = [
        F.concat(F.lit(separator), to_column(part).cast("string")) for part in others
    ]
    return F.concat(to_column(first).cast("string"), *remaining_parts)


def extract_province_code(location_code: ColumnOrName) -> Column:
    """Return the first four digits of a six-digit location code, restoring a leading zero lost in numeric storage."""
    code = to_column(location_code).try_cast("bigint")
    digits = F.when(code >= 100_000, code.cast("string")).when(
        code >= 100, F.concat(F.lit("0"), code.cast("string"))
    )
    return F.substring(digits, 1, 4)


def format_count_label(text: ColumnOrName, count: ColumnOrName) -> Column:
    """Format a value and its count as a report label, such as ``CENTRO (1,234)``."""
    return F.concat(
        to_column(text), F.lit(" ("), F.format_number(to_column(count), 0), F.lit(")")
    )

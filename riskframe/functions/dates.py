"""Date parsing with explicit formats, and date and timestamp differences.

A layout is a format string with the fixed-width fields YYYY, MM, DD, hh, mm and ss; a single
M or D matches one or two digits. All other characters are literals. Values are timezone-naive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.expressions import ColumnOrName, to_column
from riskframe.functions.missing import raise_if_unparsed
from riskframe.functions.periods import month_index, date_to_period

DAY_FIRST_FORMATS = (
    "YYYYMM",
    "YYYYMMDD",
    "DD/MM/YYYY",
    "DD-MM-YYYY",
    "YYYY-MM-DD",
    "DD/MM/YYYY hh:mm:ss",
    "YYYY-MM-DD hh:mm:ss",
)

_FIELDS = {
    "YYYY": ("year", "(?!0000)([0-9]{4})"),
    "MM": ("month", "([0-9]{2})"),
    "M": ("month", "([0-9]{1,2})"),
    "DD": ("day", "([0-9]{2})"),
    "D": ("day", "([0-9]{1,2})"),
    "hh": ("hour", "([01][0-9]|2[0-3])"),
    "mm": ("minute", "([0-5][0-9])"),
    "ss": ("second", "([0-5][0-9])"),
}
_DEFAULTS = {"year": None, "month": 1, "day": 1, "hour": 0, "minute": 0, "second": 0}


def _parse_with_format(text: Column, layout: str) -> Column:
    tokens = re.split(f"({'|'.join(_FIELDS)})", layout)
    fields = [_FIELDS[token][0] for token in tokens if token in _FIELDS]
    if "year" not in fields or len(set(fields)) < len(fields):
        raise ValueError(f"Layout {layout!r} needs a year, and no field may come twice")
    pattern = (
        r"\A"
        + "".join(
            _FIELDS[token][1] if token in _FIELDS else re.escape(token)
            for token in tokens
        )
        + r"\z"
    )
    parts = [
        (
            F.regexp_extract(text, pattern, fields.index(field) + 1).try_cast("int")
            if field in fields
            else F.lit(default)
        )
        for field, default in _DEFAULTS.items()
    ]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def parse_timestamp(
    text: ColumnOrName, layouts: Sequence[str] = DAY_FIRST_FORMATS, strict: bool = False
) -> Column:
    """Parse a timestamp using the first layout that fully matches. Each row is parsed independently.

    The day defaults to 1 and the time to midnight. An invalid timestamp returns null,
    or fails the job if ``strict`` is set.
    """
    if isinstance(layouts, str) or not layouts:
        raise ValueError("layouts must be a non-empty list")
    text = to_column(text)
    timestamp = F.coalesce(*[_parse_with_format(text, layout) for layout in layouts])
    return (
        raise_if_unparsed(text, timestamp, " or ".join(layouts))
        if strict
        else timestamp
    )


def parse_date(
    text: ColumnOrName, layout: str = "D/M/YYYY", strict: bool = False
) -> Column:
    """Parse a date using the same rules as ``parse_timestamp``."""
    return parse_timestamp(text, [layout], strict).cast("date")


def date_text_to_period(
    text: ColumnOrName, layout: str = "D/M/YYYY", strict: bool = False
) -> Column:
    """Parse a date string and return its YYYYMM period."""
    return date_to_period(parse_date(text, layout, strict))


def months_between_30_day(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the absolute difference between two timestamps in whole 30-day months, using 24-hour days."""
    elapsed = F.abs(
        to_column(first).cast("timestamp_ntz") - to_column(second).cast("timestamp_ntz")
    )
    return F.floor(F.extract(F.lit("DAY"), elapsed) / 30).cast("int")


def calendar_months_between(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the absolute difference in calendar months, ignoring the day and time."""
    return F.abs(
        month_index(date_to_period(first)) - month_index(date_to_period(second))
    )


def age_in_year(birth_date_text: ColumnOrName, year: int) -> Column:
    """Return ``year`` minus the birth year, or null if the birth date does not end in four digits."""
    birth_year = F.substring(to_column(birth_date_text), -4, 4)
    return F.when(birth_year.rlike("[0-9]{4}"), year - birth_year.try_cast("int"))

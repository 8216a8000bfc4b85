"""Arithmetic on periods: calendar months encoded as YYYYMM integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.expressions import ColumnOrName, to_column, array_literal
from riskframe.functions.scales import map_to_number

# Month abbreviations used in dates such as 15-MAR-16.
ENGLISH_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
# Month names used to label data deliveries.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

_MONTH_NUMBERS = {name: number for number, name in enumerate(ENGLISH_MONTHS, start=1)}


def period_year(period: ColumnOrName) -> Column:
    """Extract the year from a YYYYMM period."""
    return F.floor(to_column(period) / 100).cast("int")


def period_month(period: ColumnOrName) -> Column:
    """Extract the month from a YYYYMM period."""
    return F.pmod(to_column(period), F.lit(100)).cast("int")


def is_valid_period(period: ColumnOrName) -> Column:
    """Check whether a period has six digits and a month from 01 to 12. Null input returns null."""
    return to_column(period).between(100001, 999912) & period_month(period).between(
        1, 12
    )


def month_index(period: ColumnOrName) -> Column:
    """Convert a period to months since January of year 0, so that periods can be subtracted."""
    return period_year(period) * 12 + period_month(period) - 1


def shift_period(period: ColumnOrName, months: int | Column) -> Column:
    """Shift a period by the given number of calendar months. Invalid periods return null."""
    index = month_index(period) + months
    return F.when(
        is_valid_period(period),
        (F.floor(index / 12) * 100 + F.pmod(index, F.lit(12)) + 1).cast("int"),
    )


def period_gap(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Count the months strictly between two periods, regardless of argument order."""
    month_diff = F.abs(month_index(first) - month_index(second))
    return F.when(month_diff == 0, 0).otherwise(month_diff - 1)


def date_to_period(date: ColumnOrName) -> Column:
    """Convert a date or timestamp to its YYYYMM period."""
    return F.year(to_column(date)) * 100 + F.month(to_column(date))


def period_from_text(text: ColumnOrName) -> Column:
    """Extract the period from a fixed-width date string such as 15-MAR-16, assuming years 2000 to 2099.

    The day is ignored, so an invalid date such as 31-FEB-18 still returns its period.
    """
    text = to_column(text)
    month = map_to_number(F.substring(text, 4, 3), _MONTH_NUMBERS)
    # Wrapping the year in digits rejects leading or trailing signs and whitespace that a cast would accept.
    period_base = F.concat(
        F.lit("20"), F.rpad(F.substring(text, 8, 2), 2, "?"), F.lit("00")
    ).try_cast("int")
    return month + period_base


def period_label(period: ColumnOrName, prefix: str = "") -> Column:
    """Format a period as prefix, Spanish month name and year, e.g. ``enero2019``. Invalid months return null."""
    month_name = F.get(
        array_literal(SPANISH_MONTHS, "array<string>"), period_month(period) - 1
    )
    return F.concat(F.lit(prefix), month_name, period_year(period).cast("string"))


def add_months_to_period(period: int, months: int) -> int:
    """Shift a period given as a Python int, such as a job parameter. See ``shift_period`` for columns."""
    year, month = divmod(period, 100)
    if not (1000 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"{period} is not a month written as YYYYMM")
    year_offset, month_offset = divmod(month - 1 + months, 12)
    return (year + year_offset) * 100 + month_offset + 1

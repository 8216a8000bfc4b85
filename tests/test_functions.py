"""Unit tests for the scalar functions. All document IDs, dates and malformed strings are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskframe.functions import dates, missing, numbers, periods, rowwise, scales, text
from tests.helpers import NAN


@pytest.fixture
def check(table):
    def assert_cases(schema, expression, cases):
        rows = [value if isinstance(value, tuple) else (value,) for value in cases]
        actual = [row[0] for row in table(schema, rows).select(expression).collect()]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_markers_to_null_requires_exact_match(check):
    check(
        "x string",
        missing.markers_to_null("x"),
        {"ND": None, "": None, "#N/A": None, "Nd": "Nd", "ND ": "ND ", " ": " "},
    )


def test_sentinel_and_nan_become_null(check):
    check(
        "x string",
        missing.sentinel_to_null("x", "P"),
        {"P": None, "p": "p", None: None},
    )
    check("x double", missing.nan_to_null("x"), {NAN: None, 1.5: 1.5, None: None})


def test_period_from_text_parses_by_position(check):
    valid_cases = {
        "15-MAR-16": 201603,
        "31-FEB-18": 201802,
        "01-JAN-99": 209901,
        "xx/DEC/2017": 202012,
    }
    invalid_inputs = [
        "15-Mar-16",
        "15-MAR-1",
        "15-MAR-",
        "15-MAR-+6",
        "15-MAR-6 ",
        "15-MAR-1.",
        "5-MAR-16",
        "",
        None,
    ]
    check(
        "x string",
        periods.period_from_text("x"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_period_parts_and_shifts(check):
    check("x int", periods.period_year("x"), {201811: 2018, 0: 0, -5: -1, None: None})
    check("x int", periods.period_month("x"), {201811: 11, 201713: 13})
    check(
        "x int",
        periods.shift_period("x", 2),
        {201811: 201901, 201810: 201812, 201713: None, 0: None, 2**31 - 1: None},
    )
    check("x int", periods.shift_period("x", -18), {201812: 201706, 201806: 201612})
    check(
        "x int",
        periods.period_label("x", "ren_"),
        {201901: "ren_enero2019", 201900: None, None: None},
    )


def test_period_gap_counts_months_strictly_between(check):
    cases = {
        (201801, 201801): 0,
        (201712, 201801): 0,
        (201801, 201804): 2,
        (201903, 201711): 15,
        (None, 201801): None,
    }
    check("a int, b int", periods.period_gap("a", "b"), cases)


def test_add_months_to_period_rejects_invalid_month():
    assert [periods.add_months_to_period(201811, n) for n in (-11, 0, 2)] == [
        201712,
        201811,
        201901,
    ]
    with pytest.raises(ValueError, match="201813"):
        periods.add_months_to_period(201813, 1)


def test_date_parsing_returns_null_for_invalid_dates(check):
    valid_cases = {
        "1/2/1980": date(1980, 2, 1),
        "29/02/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "31/02/1980",
        "01/02/80",
        "1/1/0000",
        "1/2/1980\n",
        " 1/2/1980",
        "١/٢/١٩٨٠",
        None,
    ]
    check(
        "x string", dates.parse_date("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )
    check(
        "x string",
        dates.date_text_to_period("x"),
        {"1/2/1980": 198002, "1/1/0001": 101, "x": None},
    )


def test_parse_timestamp_detects_format_per_row(check):
    cases = {
        "201803": datetime(2018, 3, 1),
        "02/03/2018 04:05:06": datetime(2018, 3, 2, 4, 5, 6),
        "2018-03-02 23:59:60": None,
    }
    check("x string", dates.parse_timestamp("x"), cases)
    check(
        "x string",
        dates.parse_timestamp("x", ["MM.DD.YYYY"]),
        {"03.02.2018": datetime(2018, 3, 2), "03x02x2018": None},
    )
    with pytest.raises(ValueError, match="needs a year"):
        dates.parse_timestamp("x", ["DD/MM"])


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (dates.parse_date, "1/2/1980", "31/2/1980"),
        (dates.parse_timestamp, "201803", "201813"),
        (numbers.parse_double, " ", "4+1"),
    ],
)
def test_strict_mode_error_includes_invalid_value(table, parse, good, bad):
    assert (
        len(
            table("x string", [(good,), (None,)])
            .select(parse("x", strict=True))
            .collect()
        )
        == 2
    )
    with pytest.raises(PySparkException, match="Cannot read") as exc_info:
        table("x string", [(good,), (bad,)]).select(parse("x", strict=True)).collect()
    assert bad in str(exc_info.value)


def test_30_day_and_calendar_month_differences(check):
    pairs = [
        (datetime(2018, 1, 31), datetime(2018, 2, 1)),
        (datetime(2018, 1, 1, 23), datetime(2018, 1, 31, 1)),
        (datetime(2018, 1, 31), datetime(2018, 1, 1)),
        (None, datetime(2018, 1, 1)),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    check(
        schema,
        dates.months_between_30_day("a", "b"),
        dict(zip(pairs, [0, 0, 1, None], strict=True)),
    )
    check(
        schema,
        dates.calendar_months_between("a", "b"),
        dict(zip(pairs, [1, 0, 0, None], strict=True)),
    )


def test_age_in_year_requires_trailing_four_digit_year(check):
    check(
        "x string",
        dates.age_in_year("x", 2018),
        {"01/02/1980": 38, "9999": -7981, "01/02/80": None, "980": None, "-980": None},
    )


def test_numeric_parsing_is_stricter_than_cast(check):
    invalid_cases = dict.fromkeys(
        ["1,55", "NaN", "Infinity", "1d", "0x10", ".", " ", "\t4", "4\n"]
    )
    check(
        "x string",
        numbers.parse_double("x"),
        {" 4 ": 4.0, "-.5": -0.5, "5.": 5.0, "+1E3": 1000.0} | invalid_cases,
    )
    check(
        "x string",
        numbers.parse_integer("x", "int"),
        {" +007 ": 7, "2147483648": None, "1.0": None},
    )


def test_format_plain_decimal_uses_shortest_form_without_exponent(check):
    cases = {
        4.35: "4.35",
        9640.0: "9640.0",
        1.2e7: "12000000.0",
        -5e-5: "-0.00005",
        0.0: "0.0",
        2e23: "2" + "0" * 23 + ".0",
    }
    check(
        "x double",
        numbers.format_plain_decimal("x"),
        cases | {0.1 + 0.2: "0.30000000000000004", float("-inf"): "-inf", None: None},
    )


def test_threshold_flag_is_inclusive(check):
    check(
        "x double", numbers.threshold_flag("x", 0.5), {0.5: 1, 0.49: 0, NAN: 0, None: 0}
    )


def test_identifier_formatting(check):
    padding_cases = {
        "123": "00000123",
        "-123": "-0000123",
        "+": "+0000000",
        "": "00000000",
        "123456789": "123456789",
        None: None,
    }
    check("x string", text.zero_pad("x"), padding_cases)
    check(
        "a int, b string",
        text.composite_key("a", "b"),
        {(1, "007"): "1-007", (None, "007"): None, (1, None): None},
    )
    check(
        "x int",
        text.extract_province_code("x"),
        {
            150101: "1501",
            40101: "0401",
            100000: "1000",
            100: "0100",
            99: None,
            -150101: None,
        },
    )


def test_text_functions_follow_unicode_rules(check):
    check("x string", text.strip_punctuation("x"), {"a(b)/c-d": "ab cd"})
    check(
        "x string",
        text.tokenize("x"),
        {
            "AUTO auto/x VEHÍCULO m³ a_1": ["auto", "auto", "vehículo", "m³", "a_1"],
            "": [],
            None: None,
        },
    )
    check(
        "x string",
        text.trim_upper("x"),
        {" straße ñ ": "STRASSE Ñ", "\ta": "\tA", "  ": None},
    )


def test_ordinal_encoding_and_recoding(check):
    check(
        "x string",
        scales.ordinal_encode("x", ["F", "M"]),
        {"F": 0, "M": 1, "m": None, None: None},
    )
    levels = {
        "SECUNDARIA COMPLETA": 3,
        "SECUNDARIA INCOMPLETA": 3,
        "SUPERIOR": 6,
        "OTRO": None,
    }
    check("x string", scales.encode_by_prefix("x", {"SEC": 2, "SUP": 6}, "ETA"), levels)
    check(
        "x string",
        scales.recode("x", {"a": "b", "b": None, None: "a"}),
        {"a": "b", "b": None, None: "a", "c": "c"},
    )


def test_rowwise_statistics_skip_missing_values(check):
    schema = "a double, `b.c` double, d int"
    columns = ["a", "b.c", "d"]
    some_missing = (1.0, NAN, 4)
    all_missing = (None, NAN, None)
    check(schema, rowwise.row_null_count(columns), {some_missing: 1, all_missing: 3})
    check(schema, rowwise.row_sum(columns), {some_missing: 5.0, all_missing: 0.0})
    check(schema, rowwise.row_mean(columns), {some_missing: 2.5, all_missing: None})


def test_steps_since_event_stops_at_null_or_negative_count(check):
    cases = {(0, 0, 2): 3, (0, None, 2): 0, (1, 0, 0): 1, (0, 0, 0): 0, (-1, 1, 0): 0}
    check("a int, b int, c int", rowwise.steps_since_event(["a", "b", "c"]), cases)


def test_functions_accept_column_expressions(check):
    check("x string", text.zero_pad(F.trim("x"), width=4), {" 12 ": "0012"})

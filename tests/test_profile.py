from __future__ import annotations

import bisect
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import profile, sketches
from riskframe.queries import profiles
from tests.helpers import (
    NAN,
    assert_rows_equal,
    get_data_folder,
    get_physical_plan,
    lower_hot_key_threshold,
)


def collect_by_column(df):
    return {row.column_name: row for row in df.collect()}


def test_describe_returns_expected_statistics(table):
    rows = [
        ("a", 1.0, 10, None),
        ("a", 2.0, 2, None),
        ("b", 3.0, None, None),
        (None, 4.0, None, None),
        (None, NAN, None, None),
    ]
    actual = collect_by_column(
        profile.describe(table("t string, x double, n int, at date", rows), top=3)
    )
    assert actual["t"][1:12] == (
        "string",
        "Categoria",
        2,
        0.4,
        3,
        2,
        "a (2)",
        "b (1)",
        "",
        "a",
        2,
    )
    assert actual["x"][-7:] == pytest.approx(
        (2.5, 1.2909944, 1.0, 1.75, 2.5, 3.25, 4.0)
    )
    assert (actual["n"].top_1, actual["n"].top_2) == ("2 (1)", "10 (1)")
    assert (
        actual["at"].tipo,
        actual["at"].n_distinct,
        actual["at"].top_1,
        actual["at"].mean_value,
    ) == ("", 0, "", None)


def test_distinct_profile_compares_values_in_native_type(table):
    rows = [
        (0.0, 2**53, Decimal("1.00000000000000000001"), date(2018, 1, 1)),
        (-0.0, 2**53 + 1, Decimal(1), date(2018, 1, 1)),
    ]
    df = table("zero double, big bigint, fine decimal(30,20), text date", rows)
    assert_rows_equal(
        profile.distinct_profile(df),
        [("zero", 1), ("big", 2), ("fine", 2), ("text", 1)],
    )


def test_exact_quantiles_match_numpy_across_slices(spark, table):
    rng = random.Random(1)
    values = [1e9 + rng.choice([0.0, rng.gauss(0, 1)]) for _ in range(1001)]
    df = table("x double", [(x,) for x in values])
    with lower_hot_key_threshold(spark):
        actual = profile.numeric_summary(
            df, quantiles={"p0": 0, "p13": 0.1337, "p100": 1}
        ).first()
    assert [actual.p0, actual.p13, actual.p100] == pytest.approx(
        np.quantile(values, [0, 0.1337, 1]), abs=1e-6, rel=0
    )
    assert actual.std_value == pytest.approx(np.std(values, ddof=1))


def test_empty_table_profiles_include_every_column(table):
    empty_df = table("t string, x double", [])
    assert_rows_equal(
        profile.null_profile(empty_df),
        [("t", 1, 2, 0, 0, None), ("x", 2, 2, 0, 0, None)],
    )
    assert_rows_equal(profile.numeric_summary(empty_df), [("x", 0, *[None] * 7)])
    assert_rows_equal(profile.top_values(empty_df, "t", n=2), [("t", "", "")])
    assert_rows_equal(profile.categorical_domains(empty_df), [("t", 0, [])])
    assert_rows_equal(profile.table_shape(empty_df), [(0, 2, ["t", "x"])])
    assert_rows_equal(
        sketches.approx_distinct_profile(empty_df), [("t", 0, 0), ("x", 0, 0)]
    )
    assert_rows_equal(sketches.approx_quartiles(empty_df), [("x", 0, *[None] * 5)])
    assert_rows_equal(sketches.heavy_hitters(empty_df), [])


def test_categorical_domains_cardinality_limit_is_exclusive(spark):
    df = spark.range(24).selectExpr("id % 11 AS eleven", "id % 12 AS twelve")
    assert_rows_equal(
        profile.categorical_domains(df, df.columns, fewer_than=12),
        [("eleven", 11, [str(n) for n in range(11)])],
    )


def test_value_counts_filters_by_frequency(table):
    df = table("t string", [("a",), ("a",), ("b",), (None,), (None,)])
    assert_rows_equal(profile.value_counts(df, "t", at_least=2), [("t", "a", 2)])
    assert_rows_equal(profile.value_counts(df, "t", fewer_than=2), [("t", "b", 1)])


def test_distinct_profile_scans_wide_table_once(spark):
    assert (
        get_physical_plan(
            profiles.distinct_profile(spark, get_data_folder("sf0.001"))
        ).count("FileScan")
        == 1
    )


@pytest.fixture(params=["sample", "odd"])
def policies(request, odd_folder):
    folder = odd_folder if request.param == "odd" else get_data_folder("sf0.01")
    return folder, pd.read_parquet(f"{folder}/policies.parquet")


def test_approx_distinct_counts_are_within_error_bound(spark, policies):
    folder, pdf = policies
    actual = collect_by_column(profiles.approx_distinct_profile(spark, folder))
    assert set(actual) == set(pdf.columns)
    for name, n_distinct in pdf.nunique().items():
        assert actual[name].n_values == pdf[name].count()
        assert abs(actual[name].n_distinct - n_distinct) <= max(2, 0.05 * n_distinct)
        assert (actual[name].n_distinct == 0) == (n_distinct == 0)


def assert_quartiles(actual, values):
    values = sorted(values)
    assert (actual.n_values, actual.min_value, actual.max_value) == (
        len(values),
        min(values, default=None),
        max(values, default=None),
    )
    for name, quantile in profile.QUARTILES.items() if values else ():
        min_rank = bisect.bisect_left(values, actual[name]) + 1
        max_rank = bisect.bisect_right(values, actual[name])
        tolerance = 0.001 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_approx_quartiles_are_within_error_bound(spark, policies):
    folder, pdf = policies
    actual = collect_by_column(profiles.approx_quartiles(spark, folder))
    assert set(actual) == set(pdf.select_dtypes("number").columns) - {"row_id"}
    for name, row in actual.items():
        assert_quartiles(row, pdf[name].dropna())


def test_approx_top_values_are_within_error_bound(spark, policies):
    folder, pdf = policies
    actual = {
        (row.column_name, row.cell_value): row.n_rows
        for row in profiles.approx_top_values(spark, folder).collect()
    }
    exact_counts = {
        (name, value): n
        for name in pdf.select_dtypes("object")
        for value, n in pdf[name].value_counts().items()
    }
    assert {key for key, n in exact_counts.items() if n >= 0.01 * len(pdf)} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert exact_counts[key] >= 0.005 * len(pdf) and abs(
            estimate - exact_counts[key]
        ) <= 0.005 * len(pdf)


def test_sketch_error_bounds_hold_when_input_exceeds_capacity(spark):
    n = 300_000
    tag_expr = "CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 201 = 1 THEN 'rare' ELSE string(id) END AS tag"
    df = spark.range(0, n, 1, 5).selectExpr("id", tag_expr)
    assert_quartiles(sketches.approx_quartiles(df).first(), range(n))
    assert sketches.approx_distinct_profile(
        df, "id"
    ).first().n_distinct == pytest.approx(n, rel=0.05)
    (heavy_hitter,) = sketches.heavy_hitters(df).collect()
    assert (heavy_hitter.cell_value, heavy_hitter.n_rows) == (
        "common",
        pytest.approx(n / 100, abs=0.0025 * n),
    )

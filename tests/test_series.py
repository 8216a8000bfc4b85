"""Check that window operations match pandas with and without slicing of skewed series."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import windows
from riskframe.operators.series import SeriesWindow
from riskframe.operators.skew import slice_series
from tests.helpers import (
    NAN,
    assert_rows_equal,
    get_physical_plan,
    settings,
    lower_hot_key_threshold,
    values,
)

SCHEMA = "id int, key string, month int, x double"
ORDER = ["month", "id"]


def generate_skewed_panel(n_rows: int = 1500) -> list[tuple]:
    """Generate panel data with a hot key (~1/3 of rows), null keys (~1/6) and a series of mostly missing values."""
    rng = random.Random(3)
    rows = []
    for i in rng.sample(range(n_rows), n_rows):
        key = rng.choice(
            ["hot", "hot", None, "sparse", "empty", f"k{rng.randrange(40)}"]
        )
        has_value = rng.random() < {"sparse": 0.015, "empty": 0}.get(key, 0.7)
        rows.append(
            (
                i,
                key,
                rng.choice([None, 1, 2, 2, 2, 3]),
                float(rng.randint(-9, 9)) if has_value else rng.choice([None, NAN]),
            )
        )
    return rows


def compute_with_pandas(transform_fn) -> list[tuple]:
    pdf = pd.DataFrame(
        generate_skewed_panel(), columns=["id", "key", "month", "x"]
    ).sort_values(ORDER)
    results = pdf.groupby("key")["x"].transform(transform_fn)
    return [
        (int(i), None if pd.isna(result) else float(result))
        for i, result in zip(pdf["id"], results, strict=True)
    ]


@pytest.fixture(params=[20, 10**6], ids=["sliced", "whole"])
def rows(request, spark, table):
    with lower_hot_key_threshold(spark, request.param):
        yield table(SCHEMA, generate_skewed_panel()).repartition(3)


@pytest.mark.parametrize(
    ("statistic", "window", "min_periods"),
    [("sum", 12, 3), ("mean", 6, 3), ("mean", 1, 1), ("sum", 70, 0)],
)
def test_rolling(rows, statistic, window, min_periods):
    rolling_df = windows.rolling(
        rows, statistic, {"y": "x"}, "key", ORDER, window, min_periods
    )
    assert_rows_equal(
        rolling_df.select("id", "y"),
        compute_with_pandas(
            lambda x: x.rolling(window, min_periods=min_periods).agg(statistic)
        ),
    )


@pytest.mark.parametrize("statistic", ["sum", "mean"])
def test_expanding(rows, statistic):
    expanding_df = windows.expanding(rows, statistic, {"y": "x"}, "key", ORDER)
    assert expanding_df.columns == [*rows.columns, "y"]
    assert_rows_equal(
        expanding_df.select("id", "y"),
        compute_with_pandas(lambda x: x.expanding(min_periods=3).agg(statistic)),
    )


@pytest.mark.parametrize(("for_next_row", "shift"), [(False, 7), (True, 6)])
def test_lags(rows, for_next_row, shift):
    lagged_df = windows.with_lags(
        rows, "x", "key", ORDER, depth=7, for_next_row=for_next_row
    )
    assert_rows_equal(
        lagged_df.select("id", "x_7"), compute_with_pandas(lambda x: x.shift(shift))
    )


def test_backfill_then_forward_fill_stays_within_series(rows):
    expected = dict(compute_with_pandas(lambda x: x.bfill().ffill()))
    expected |= {
        i: None if pd.isna(x) else x
        for i, key, _, x in generate_skewed_panel()
        if key is None
    }
    assert_rows_equal(
        windows.backfill_then_forward_fill(rows, "x", "key", ORDER).select("id", "x"),
        list(expected.items()),
    )


def test_global_row_numbering_returns_sorted_rows(rows):
    numbered_rows = SeriesWindow(rows, (), ["key", *ORDER]).numbered("place").collect()
    expected = pd.DataFrame(
        generate_skewed_panel(), columns=["id", "key", "month", "x"]
    ).sort_values(["key", *ORDER])["id"]
    assert [(row.place, row.id) for row in numbered_rows] == list(
        enumerate(expected, start=1)
    )


def test_running_sums_support_null_keys_and_series_totals(rows):
    counts_df = SeriesWindow(rows, "key", ORDER, null_is_key=True).running_sums(
        {"place": F.lit(1)}, totals={"size": F.lit(1)}
    )
    sizes_df = counts_df.groupBy("key", "size").agg(
        F.countDistinct("place"), F.max("place")
    )
    assert_rows_equal(
        sizes_df, [(key, n, n, n) for key, n in rows.groupBy("key").count().collect()]
    )


def test_only_hot_keys_are_split_into_balanced_slices(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, -1, id % 5000) AS key")
    with lower_hot_key_threshold(spark, 1000):
        slices = slice_series(df, ["key"], ["id"])
    slice_sizes = df.groupBy("key", slices.number.alias("slice")).count().collect()
    assert {row.key for row in slice_sizes if row.slice > 0} == {-1}
    assert max(row["count"] for row in slice_sizes) < 2000


def test_slice_boundaries_preserve_microsecond_precision(spark, table):
    start = datetime(2018, 3, 11, 2, 30)
    df = table(
        "id int, at timestamp_ntz",
        [(i, start + timedelta(microseconds=i)) for i in range(400)],
    )
    with lower_hot_key_threshold(spark):
        assert values(windows.with_lags(df, "id", (), "at", depth=1), "id_1") == [
            None,
            *range(399),
        ]


def test_lags_share_one_shuffle_without_hot_keys(table):
    plan = get_physical_plan(
        windows.with_lags(
            table(SCHEMA, generate_skewed_panel()),
            ["x", "month"],
            "key",
            ORDER,
            depth=7,
        )
    )
    assert (plan.count("Exchange"), plan.count("Window [")) == (1, 1)


def test_rejects_invalid_window_arguments(table):
    with pytest.raises(ValueError, match="cannot hold"):
        windows.rolling(table(SCHEMA, []), "sum", {"y": "x"}, "key", ORDER, window=2)
    with pytest.raises(ValueError, match="Unknown statistic"):
        windows.expanding(table(SCHEMA, []), "median", {"y": "x"}, "key", ORDER)


def test_global_row_numbering_stays_within_shuffle_bypass_merge_threshold(spark):
    with lower_hot_key_threshold(spark), settings(
        spark, {"spark.sql.shuffle.partitions": 100}
    ):
        numbered_df = SeriesWindow(spark.range(20_000), (), "id").numbered("place")
        assert 150 < numbered_df.rdd.getNumPartitions() <= 200
        assert [tuple(row) for row in numbered_df.collect()] == [
            (n, n + 1) for n in range(20_000)
        ]

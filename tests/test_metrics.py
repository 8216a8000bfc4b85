from __future__ import annotations

import itertools
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.expressions import create_literal_df
from riskframe.operators import metrics, splits
from riskframe.operators.splits import PeriodRange, TimeSplit
from riskframe.queries import evaluation, evaluation_sql, policies
from tests.helpers import NAN, assert_rows_equal, get_data_folder, connect_duckdb

SCHEMA = "y boolean, p double"
EXAMPLE = [
    (False, 0.1),
    (None, 0.4),
    (True, 0.35),
    (True, 0.8),
    (True, NAN),
    (False, None),
]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(
            st.booleans(), st.sampled_from([-0.0, 0.0, 0.3, 0.3 + 1e-16, 1.0, math.inf])
        ),
        max_size=25,
    )
)
def test_auc_equals_fraction_of_correctly_ranked_pairs(spark, rows):
    pairs = itertools.product([p for y, p in rows if y], [p for y, p in rows if not y])
    concordance = [
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score, neg_score in pairs
    ]
    actual = metrics.auc(
        create_literal_df(spark, rows, SCHEMA), F.col("y"), "p"
    ).first()
    assert actual.auc == (
        pytest.approx(sum(concordance) / len(concordance)) if concordance else None
    )
    assert actual.n_positive + actual.n_negative == len(rows)


def test_roc_curve_includes_origin_and_every_score(table):
    expected = [
        (0, None, 0, 0, 0.0, 0.0),
        (1, 0.8, 1, 0, 0.5, 0.0),
        (2, 0.4, 1, 1, 0.5, 0.5),
        (3, 0.35, 2, 1, 1.0, 0.5),
        (4, 0.1, 2, 2, 1.0, 1.0),
    ]
    assert_rows_equal(
        metrics.roc_curve(table(SCHEMA, EXAMPLE), F.col("y"), "p"), expected
    )
    assert_rows_equal(
        metrics.roc_curve(table(SCHEMA, []), F.col("y"), "p"),
        [(0, None, 0, 0, None, None)],
    )


def test_threshold_metrics_at_given_cutoffs(table):
    actual_df = metrics.threshold_metrics(
        table(SCHEMA, EXAMPLE), F.col("y"), "p", [0.9, 0.4]
    )
    assert_rows_equal(
        actual_df, [(0, 0.4, 2, 0.5, 0.5, 0.5), (1, 0.9, 0, 0.0, 0.5, 0.0)]
    )
    assert_rows_equal(
        metrics.threshold_metrics(table(SCHEMA, []), F.col("y"), "p", [0.5]),
        [(0, 0.5, 0, 0.0, 0.0, 0.0)],
    )


def test_evenly_spaced_cutoffs_avoid_floating_point_drift():
    assert metrics.evenly_spaced_cutoffs(0.01) == [step / 100 for step in range(100)]
    assert metrics.evenly_spaced_cutoffs(0.3) == [0, 0.3, 0.6, 0.9]


@pytest.mark.parametrize("source", ["sf0.1", "odd"])
def test_approx_auc_is_within_error_bound(spark, odd_folder, source):
    folder = odd_folder if source == "odd" else get_data_folder(source)
    exact_rows = (
        connect_duckdb(folder)
        .execute(f"FROM {evaluation_sql.auc_by_group('tipcandes')}")
        .fetchall()
    )
    expected = {
        group: (n_positive, n_negative, pytest.approx(auc, abs=0.002))
        for group, n_positive, n_negative, _, auc in exact_rows
    }
    assert {
        row[0]: row[1:4] for row in evaluation.approx_auc(spark, folder).collect()
    } == expected


def test_approx_auc_is_null_for_single_class(table):
    assert_rows_equal(
        metrics.approx_auc(table(SCHEMA, [(True, 0.3)]), F.col("y"), "p"),
        [(1, 0, None, None)],
    )


def test_holdouts_are_independent_25_percent_samples_regardless_of_row_order(spark):
    holdouts_df = policies.repeated_holdout(spark, get_data_folder("sf0.01"))
    flags = holdouts_df.toPandas().set_index("row_id")
    tolerance = 2 * math.sqrt(len(flags))
    assert all(abs(flags[name].sum() - len(flags) / 4) <= tolerance for name in flags)
    assert all(
        abs((flags[a] & flags[b]).sum() - len(flags) / 16) <= tolerance
        for a, b in itertools.combinations(flags, 2)
    )
    assert_rows_equal(
        splits.repeated_holdout(holdouts_df.select("row_id").repartition(5), "row_id"),
        holdouts_df,
    )


def test_time_split_test_periods_follow_training_cutoff():
    assert TimeSplit().ranges(201812) == {
        "train": PeriodRange(201401, 201706),
        "test1": PeriodRange(201707, 201708),
        "test2": PeriodRange(201709, 201710),
        "test3": PeriodRange(201711, 201712),
        "test_all": PeriodRange(201707, 201712),
        "recent": PeriodRange(201707, 201812),
    }
    assert TimeSplit(anchor="latest").ranges(201812)["test3"] == PeriodRange(
        201905, 201906
    )


def test_rows_with_null_period_are_excluded_from_all_splits(table):
    assert_rows_equal(
        TimeSplit().flag(table("start int", [(None,)]), "start"), [(None, *[False] * 6)]
    )

"""Tests for the options, persisted side outputs and physical plans of the insurance jobs."""

from __future__ import annotations

import re

import pytest

from riskframe.plans import terms
from riskframe.plans.history_store import HistoryStore
from riskframe.queries import policies, policies_sql, series
from tests.helpers import (
    assert_rows_equal,
    get_data_folder,
    connect_duckdb,
    get_physical_plan,
    settings,
    values,
)


def test_cancellation_requires_both_dates_by_default(table):
    cancellations = [
        ("01-JUN-16", "01-SEP-16"),
        ("01-JUN-16", None),
        (None, None),
        ("15-JUL-01", "01-JAN-16"),
    ]
    df = table(
        "id int, fecanul string, fecanucert string",
        [(i, *pair) for i, pair in enumerate(cancellations)],
    )
    df = df.selectExpr("*", "'15-MAR-16' AS fecinicert", "'15-MAR-17' AS fecfincert")
    assert values(terms.with_term_months(df), "duracion") == [3, 12, 12, 12]
    either_date_rules = terms.TermRules(needs_both_cancellations=False)
    assert values(terms.with_term_months(df, either_date_rules), "duracion") == [
        3,
        3,
        12,
        -2,
    ]


def test_history_merge_is_idempotent(spark, odd_folder, tmp_path):
    policies_df = spark.read.parquet(f"{odd_folder}/policies.parquet")
    history = HistoryStore(spark, str(tmp_path))
    history.merge(policies_df.filter("row_id > 9000"), 1)
    history.merge(policies_df.filter("row_id <= 9000"), 2)
    merged_rows = history.read().collect()
    history.merge(policies_df.filter("row_id <= 9000"), 2)
    assert_rows_equal(history.read(), merged_rows)

    history.merge(policies_df, 3)
    expected = connect_duckdb(odd_folder).execute(
        f"SELECT *, 'unchanged' AS change_kind FROM ({policies_sql.CLAIM_HISTORY_STATS})"
    )
    assert_rows_equal(
        history.read().select([column[0] for column in expected.description]),
        expected.fetchall(),
    )


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (policies.clean_policy_terms, 0),
        (policies.claim_history_stats, 2),
        (series.rolling_sum, 1),
        (series.credit_trend_features, 2),
    ],
)
def test_feature_queries_run_in_jvm_with_expected_shuffle_count(
    spark, query, n_shuffles
):
    plan = get_physical_plan(query(spark, get_data_folder("sf0.001")))
    assert plan.count("Exchange") == n_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_policy_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    policies.clean_policy_terms(spark, get_data_folder("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(prima_emitida,200.0)" in plan and "sumaseg" not in plan


def test_writing_dropped_policies_does_not_shuffle_retained_policies(
    spark, odd_folder, monkeypatch
):
    original_store, written_dfs = policies.store, []
    monkeypatch.setattr(
        policies,
        "store",
        lambda df, path: written_dfs.append(df) or original_store(df, path),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        policies.policy_intake_funnel(spark, odd_folder)
        outcomes_df, dropped_df = written_dfs
        assert re.search(
            r"Exchange hashpartitioning\(row_id.*\n.*BroadcastHashJoin.*LeftSemi",
            get_physical_plan(dropped_df),
        )
    assert_rows_equal(
        dropped_df.select("row_id", "outcome"),
        outcomes_df.filter("is_dropped").select("row_id", "outcome"),
    )

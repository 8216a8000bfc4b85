from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import dedupe, joins
from tests.helpers import (
    NAN,
    assert_rows_equal,
    get_physical_plan,
    settings,
    lower_hot_key_threshold,
)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    return spark.range(6000).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_plain_join(spark, table, skewed, how, null_safe):
    lookup_df = table(
        "key bigint, detail string",
        [(7, "a"), (7, "b"), (2, "c"), (None, "d"), (2**40, "e")],
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if null_safe
        else skewed.key == lookup_df.key
    )
    with lower_hot_key_threshold(spark, 200):
        actual_df = joins.lookup_join(
            skewed, lookup_df, "key", "id", how, null_safe=null_safe
        )
    assert_rows_equal(
        actual_df, skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_lookup_join_suffixes_overlapping_columns(table):
    actual_df = joins.lookup_join(
        table("key int, p int", [(1, 2)]),
        table("p int, key int", [(3, 1)]),
        "key",
        "key",
    )
    assert actual_df.first().asDict() == {"key": 1, "p_x": 2, "p_y": 3}


def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with lower_hot_key_threshold(spark, 50), settings(spark, NO_BROADCAST):
        partition_sizes_df = (
            joins.lookup_join(skewed, counts_df, "key", "id")
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("count"))
        )
        assert max(row[1] for row in partition_sizes_df.collect()) < 6000 / 4


@pytest.fixture
def policies_and_register(table):
    policies_df = table(
        "id int, plate string, engine string",
        [
            (1, "A", "m2"),
            (2, "?", "m1"),
            (3, None, "m1"),
            (4, None, None),
            (5, None, "A"),
        ],
    )
    register_df = table(
        "no int, placa string, motor string",
        [(30, "A", None), (10, "A", "m1"), (20, None, "m2"), (5, None, None)],
    )
    return policies_df, register_df, {"plate": "placa", "engine": "motor"}


def test_fallback_key_is_used_only_when_join_key_is_null(policies_and_register):
    joined_df = joins.join_with_fallback_keys(
        *policies_and_register, prefer="no", spread_by="id"
    )
    actual_df = joined_df.select("id", "plate", "no", "matched_by")
    assert_rows_equal(
        actual_df,
        [
            (1, "A", 10, "placa"),
            (2, "?", None, None),
            (3, None, 10, "motor"),
            (4, None, None, None),
            (5, None, None, None),
        ],
    )


def test_recover_keys_fills_null_keys_from_matched_row(policies_and_register):
    actual_df = joins.join_with_fallback_keys(
        *policies_and_register, prefer="no", spread_by="id", recover_keys=True
    )
    assert_rows_equal(
        actual_df.filter("no = 10").select("id", "plate", "engine"),
        [(1, "A", "m2"), (3, "A", "m1")],
    )


def test_union_by_name_aligns_columns_and_keeps_duplicates(table):
    union_df = joins.union_by_name(
        [
            table("a int, b string", [(1, "x"), (1, "x")]),
            table("c int, a int", [(3, 2)]),
        ]
    )
    assert_rows_equal(union_df, [(1, "x", None), (1, "x", None), (2, None, 3)])


def test_first_and_last_per_key_sort_nulls_last(table):
    df = table(
        "key string, place int", [("a", None), ("a", 2), ("a", 1), (None, 4), (None, 3)]
    )
    assert_rows_equal(dedupe.first_per_key(df, "key", "place"), [("a", 1), (None, 3)])
    assert_rows_equal(dedupe.last_per_key(df, "key", "place"), [("a", 2), (None, 4)])


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        dedupe.first_per_key(skewed, "key", "id")
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_first_per_key_with_max_uses_group_max_unless_key_is_null(table):
    rows = [
        (1, "A", 0.2, "x"),
        (2, "A", 0.9, "y"),
        (3, "A", NAN, "z"),
        (4, None, 0.1, "x"),
        (5, None, 0.8, "y"),
    ]
    deduped_df = dedupe.first_per_key_with_max(
        table("id int, plate string, p double, tag string", rows), "plate", "id", "p"
    )
    assert_rows_equal(deduped_df, [(1, "A", 0.9, "x"), (4, None, 0.1, "x")])
    assert_rows_equal(
        dedupe.first_per_key_with_max(deduped_df, "plate", "id", "p"), deduped_df
    )


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 20], ids=["full filter", "roomy filter"]
)
@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_prefiltered_join_matches_plain_join(
    table, skewed, monkeypatch, filter_words, key_type
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    lookup_df = table(
        f"key {key_type}, n int",
        [(7, 1), (7, 2), (None, 3), *[(key, 4) for key in range(-50, 900, 7)]],
    )
    assert_rows_equal(
        joins.prefiltered_join(skewed, lookup_df, "key"), skewed.join(lookup_df, "key")
    )

from __future__ import annotations

import pytest

from riskframe.operators import encoders, tokens
from riskframe.plans.schemas import FREE_TEXT_FIELDS
from riskframe.queries import encoding, encoding_sql
from riskframe.workspace import materialize
from tests.helpers import (
    NAN,
    assert_rows_equal,
    get_data_folder,
    connect_duckdb,
    get_physical_plan,
    settings,
    lower_hot_key_threshold,
    values,
)

STRATEGIES = {
    "literal": ({}, None),
    "broadcast": ({"MAX_INLINE_ENTRIES": 0}, "BroadcastHashJoin"),
    "shuffle": ({"MAX_BROADCAST_BYTES": 0}, "SortMergeJoin"),
}


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_label_encoding_follows_column_sort_order_for_each_join_strategy(
    spark, table, monkeypatch, strategy
):
    limits, expected_join = STRATEGIES[strategy]
    for name, limit in limits.items():
        monkeypatch.setattr(encoders, name, limit)
    rows = [
        ("b", 10, 0.0),
        ("a", 2, -0.0),
        (None, None, NAN),
        ("c", -1, -1.5),
        *[("b", 10, 0.0)] * 96,
    ]
    df = table(
        "id int, t string, n int, x double", [(i, *row) for i, row in enumerate(rows)]
    )
    labels = materialize(encoders.fit_label_encoding(df, ["t", "n", "x"]))
    with lower_hot_key_threshold(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        encoded_df = encoders.encode_labels(
            df, labels, {"t": "t", "n_code": "n", "x_code": "x"}, "id"
        )
        assert (
            expected_join in get_physical_plan(encoded_df)
            if expected_join
            else "Join" not in get_physical_plan(encoded_df)
        )
        assert_rows_equal(
            encoded_df.select("t", "n_code", "x_code"),
            [(0, 1, 1), (None, None, None), (2, 0, 0), *[(1, 2, 1)] * 97],
        )
        decoded_df = encoders.decode_labels(
            encoded_df, labels, {"t": "t", "n": "n_code"}, "id"
        )
        assert_rows_equal(
            decoded_df.selectExpr("id", "t", "int(n)"), df.select("id", "t", "n")
        )


def test_label_encoding_handles_very_long_values(table):
    df = table("id int, t string", enumerate(["b" * 100_000, "a"]))
    assert values(
        encoders.encode_labels(
            df, encoders.fit_label_encoding(df, "t"), {"t": "t"}, "id"
        ),
        "t",
    ) == [1, 0]


def test_apply_top_values_maps_remaining_values_to_other(table):
    df = table("id int, t string", enumerate(["a", "a", "b", None, "c"]))
    top_values = encoders.fit_top_values(df, "t", n=1, include={"t": ["c", "a"]})
    assert values(encoders.apply_top_values(df, top_values, {"t": "t"}), "t") == [
        "a",
        "a",
        "OTRO",
        None,
        "c",
    ]
    without_nulls = encoders.apply_top_values(
        df, top_values, {"t2": "t"}, keep_nulls=False
    )
    assert values(without_nulls, "t2") == ["a", "a", "OTRO", "OTRO", "c"]


def test_unseen_values_use_rare_category_code_when_available(table):
    training_df = table(
        "s string, t string",
        [("a", "z")] * 100 + [("b", None)] * 99 + [(None, "nan")] + [("z", "z")] * 100,
    )
    categories = materialize(encoders.fit_category_encoding(training_df, ["s", "t"]))
    assert_rows_equal(
        categories.filter("column_name = 's'").drop("column_name"),
        [
            ("a", 100, "a", 0),
            ("b", 99, "otro", 1),
            ("nan", 1, "otro", 1),
            ("z", 100, "z", 2),
        ],
    )
    scoring_df = table(
        "id int, s string, t string", [(1, "new", "new"), (2, "z", None)]
    )
    encoded_df = encoders.encode_categories(
        scoring_df, categories, {"s": "s", "t": "t"}, "id"
    )
    assert_rows_equal(encoded_df, [(1, 1, None), (2, 2, 0)])


@pytest.fixture(params=[tokens.MAX_INLINE_TOKENS, 0], ids=["inline", "joined"])
def texts(request, monkeypatch, table):
    monkeypatch.setattr(tokens, "MAX_INLINE_TOKENS", request.param)
    rows = [
        (1, "AUTO auto/x plan", "auto"),
        (2, "plan auto (soat) " + "plan " * 5000, None),
        (3, None, "uno"),
        (4, "x", ""),
    ]
    df = table("id int, a string, b string", rows)
    return df, materialize(tokens.build_vocabulary(df, ["a", "b"], min_rows=2))


def test_count_tokens_uses_per_field_vocabulary_over_full_text(texts):
    df, vocabulary = texts
    counts_df = tokens.count_tokens(df, vocabulary, ["a", "b"], "id")
    assert values(counts_df, "a") == [
        {"auto": 2, "plan": 1},
        {"auto": 1, "plan": 5001},
        None,
        {},
    ]
    assert values(counts_df, "b") == [{}, None, {}, {}]


def test_expand_token_counts_creates_one_column_per_vocabulary_token(texts):
    df, vocabulary = texts
    wide_df = tokens.expand_token_counts(
        df, tokens.token_columns(vocabulary, ["a", "b"]), total="n"
    )
    assert wide_df.columns == ["id", "a__auto", "a__plan", "n"]
    assert_rows_equal(
        wide_df, [(1, 2, 1, 3), (2, 1, 5001, 5002), (3, None, None, 0), (4, 0, 0, 0)]
    )


def test_wide_token_columns_match_reference_sql_counts(spark):
    folder = get_data_folder("sf0.01")
    wide_df = encoding.widen_token_columns(spark, folder)
    assert (
        not set(FREE_TEXT_FIELDS) & set(wide_df.columns)
        and "prima_emitida" in wide_df.columns
    )
    unpivoted_df = wide_df.unpivot(
        "row_id", [name for name in wide_df.columns if "__" in name], "name", "n"
    ).filter("n > 0")
    select_list = "row_id, field_name || '__' || unnest(tokens), unnest(token_counts)"
    reference_sql = f"SELECT {select_list} FROM ({encoding_sql.TEXT_TOKEN_COUNTS})"
    assert_rows_equal(
        unpivoted_df, connect_duckdb(folder).execute(reference_sql).fetchall()
    )


def test_expand_token_counts_uses_only_two_projections(table):
    df = materialize(
        table(
            "id int, a string, b string",
            [(1, "b-b/(aa) BB", None), (2, None, "cc"), (3, "", "zz")],
        )
    )
    wide_df = tokens.expand_token_counts(
        df, {"a": {"aa": "a__aa", "bb": "a__bb"}, "b": {"cc": "b__cc", "dd": "b__dd"}}
    )
    assert get_physical_plan(wide_df).count("Project [") == 2
    assert_rows_equal(
        wide_df, [(1, 1, 2, None, None), (2, None, None, 1, 0), (3, 0, 0, 0, 0)]
    )


def test_vocabulary_counts_document_frequency_and_total_occurrences(table):
    df = table("a string", [("aa bb",), ("bb aa bb bb",), ("cc",), ("",), (None,)])
    expected = [("a", "aa", 2, 2, 0), ("a", "bb", 2, 4, 1), ("a", "cc", 1, 1, None)]
    assert_rows_equal(tokens.build_vocabulary(df, "a", min_rows=2), expected)

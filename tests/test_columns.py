from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.expressions import deduplicate_names
from riskframe.functions.text import trim_upper
from riskframe.operators import cleaning, columns
from tests.helpers import NAN, assert_rows_equal


def test_column_roles_are_inferred_from_schema(table):
    df = table(
        "id bigint, band string, town string, children int, price decimal(9,2), at date",
        [],
    )
    roles = columns.infer_column_roles(
        df, exclude=["id", "absent"], ordinal=["band", "children"]
    )
    assert list(roles.values()) == [
        "excluded",
        "ordinal",
        "nominal",
        "numerical",
        "numerical",
        "other",
    ]
    assert columns.select_by_role(
        df, roles, ["ordinal", "nominal"], keep="id"
    ).columns == ["id", "band", "town"]


def test_column_renames_are_applied_simultaneously(table):
    assert columns.rename_columns(
        table("a int, b int", [(1, 2)]), {"a": "b", "b": "c"}
    ).first().asDict() == {"b": 1, "c": 2}


def test_apply_per_column_supports_wide_stacked_and_aggregated_output(table):
    df = table("id int, `a.b` string, c string", [(1, " x ", " "), (2, None, "y")])
    assert_rows_equal(
        columns.apply_per_column(df, trim_upper, keep="id"),
        [(1, "X", None), (2, None, "Y")],
    )
    stacked_df = columns.apply_per_column(df, trim_upper, keep="id", stacked=True)
    assert_rows_equal(
        stacked_df, [(1, "a.b", "X"), (1, "c", None), (2, "a.b", None), (2, "c", "Y")]
    )
    assert_rows_equal(
        columns.apply_per_column(df, F.count, stacked=True),
        [("id", 2), ("a.b", 1), ("c", 2)],
    )


@pytest.mark.parametrize(
    ("data_type", "cells", "expected"),
    [
        ("int", [0, 126], "tinyint"),
        ("int", [0, 127], "smallint"),
        ("bigint", [-128, 0], "smallint"),
        ("int", [2**31 - 1], "bigint"),
        ("bigint", [None], "bigint"),
        ("double", [0.5, NAN], "float"),
        ("double", [-1e39], "double"),
    ],
)
def test_downcast_requires_values_strictly_within_type_bounds(
    table, data_type, cells, expected
):
    df = table(f"x {data_type}, tag string", [(value, "t") for value in cells])
    downcast_df = columns.downcast(df)
    assert downcast_df.dtypes == [("x", expected), ("tag", "string")]
    assert_rows_equal(downcast_df, df)


def test_missing_value_markers_support_quotes_and_backslashes(table):
    df = table(
        "`it's` string, x double",
        [("n'a", NAN), ("\\N", 1.0), ("N", None), (None, 2.0)],
    )
    cleaned_df = cleaning.nullify_missing(df, ["n'a", "\\N"], count_as="n")
    assert_rows_equal(
        cleaned_df, [(None, None, 1), (None, 1.0, 1), ("N", None, 0), (None, 2.0, 0)]
    )


def test_sentinels_and_fill_values_apply_per_column(table):
    df = table("a string, b string, x double", [("P", "P", NAN)])
    assert_rows_equal(
        cleaning.fill_missing(cleaning.nullify_sentinels(df, {"a": "P"}), {"x": 0.0}),
        [(None, "P", 0.0)],
    )


def test_snapshot_deltas_treat_missing_values_as_zero(table):
    df = table(
        "x_0 double, x_6 double, x_12 double, x_24 double",
        [(10.0, None, 15.0, 10.0), (NAN, 1.0, NAN, None)],
    )
    deltas = cleaning.compute_snapshot_deltas(df, "x", [0, 6, 12, 24])
    assert deltas.columns == ["x_0", "x_d1", "x_d2", "x_d3"]
    assert_rows_equal(deltas, [(10.0, -10.0, 5.0, 0.0), (0.0, 1.0, 0.0, 0.0)])


def test_deduplicate_names_suffixes_case_insensitive_duplicates():
    assert deduplicate_names(["TDOC", "tdoc", "tdoc_2", "sı", "si"]) == [
        "TDOC",
        "tdoc_2",
        "tdoc_2_2",
        "sı",
        "si_2",
    ]

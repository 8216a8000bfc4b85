"""Tests for small hand-computed cases and the side outputs that queries write. All rows are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators.profile import grouped_profile
from riskframe.plans import credit, schemas, terms
from riskframe.plans.history_store import HistoryStore
from riskframe.queries import encoding, files, policies, profiles
from tests.helpers import NAN, assert_rows_equal, get_latest_output_folder, settings

REPORTS_SCHEMA = (
    "report_id bigint, id_unico bigint, periodo int, saldo_sbs double, ingreso double"
)


def create_df_from_dicts(table, schema, *rows):
    return table(
        schemas.to_ddl(schema), [[row.get(name) for name in schema] for row in rows]
    )


def test_debt_snapshots_look_back_from_booking_month_and_apply_corrections(table):
    report_rows = [
        (1, 7, 201803, 100.0, None),
        (2, 7, 201803, 150.0, None),
        (3, 7, 201709, 40.0, None),
    ]
    terms_df = table(
        "row_id bigint, cuc string, periodo int",
        [(1, "c", 201803), (2, "stranger", 201803)],
    )
    snapshots_df = credit.build_debt_snapshots(
        terms_df,
        table("id_persona bigint, cuc string", [(7, "c")]),
        table(REPORTS_SCHEMA, report_rows),
    )
    result_df = snapshots_df.select(
        "row_id", "saldo_0", "saldo_6", "saldo_12", "n_null", "saldo_d1", "saldo_d2"
    )
    assert_rows_equal(
        result_df,
        [(1, 150.0, 40.0, None, 2, -110.0, -150.0), (2, None, None, None, 4, 0.0, 0.0)],
    )


def test_credit_trends_fill_missing_values_from_next_month_first(table):
    report_rows = [
        (1, 7, 201711, 10.0, 200.0),
        (2, 7, 201712, NAN, None),
        (3, 7, 201803, 40.0, None),
    ]
    result_df = credit.build_trend_features(
        table(REPORTS_SCHEMA, [*report_rows, (4, 7, 201813, 999.0, 1.0)])
    )
    assert_rows_equal(result_df, [(7, 201803, 3, 2, 40.0, 200.0, 30.0, 30.0, 0.2)])


def test_every_raw_row_has_one_intake_outcome(table):
    base_row = {
        "cuc": "c",
        "fecinicert": "15-MAR-16",
        "fecfincert": "01-MAR-17",
        "prima_emitida": 201.0,
    }
    cases = [
        ({"placa": "A"}, "by_plate"),
        ({"placa": "A"}, "repeated"),
        ({"nro_motor": "M"}, "by_engine"),
        ({"placa": "B", "nro_motor": "M"}, "no_vehicle"),
        ({"placa": "C", "prima_emitida": 200.0}, "low_premium"),
        ({"placa": "D", "fecfincert": "15-APR-17", "prima_emitida": 1.0}, "not_annual"),
        ({"placa": "E", "fecinicert": "soon"}, "bad_dates"),
    ]
    raw_df = create_df_from_dicts(
        table,
        schemas.POLICY_TERMS,
        *[
            base_row | overrides | {"row_id": n}
            for n, (overrides, _) in enumerate(cases)
        ],
    )
    vehicles_df = create_df_from_dicts(
        table, schemas.VEHICLES, {"row_id": 1, "placa": "A", "motor": "M"}
    )
    expected = [(n, outcome) for n, (_, outcome) in enumerate(cases)]
    assert_rows_equal(
        terms.intake_outcomes(raw_df, vehicles_df).select("row_id", "outcome"), expected
    )


def test_grouped_profile_counts_nan_as_null_and_keeps_null_group(table):
    monthly_df = table(
        "periodo int, x double", [(1, 2.0), (1, 2.0), (1, 5.0), (1, NAN), (None, None)]
    )
    expected = [
        (1, "x", 4, 1, 2, 3.0, 2.0, 5.0),
        (None, "x", 1, 1, 0, None, None, None),
    ]
    assert_rows_equal(grouped_profile(monthly_df, "periodo", "x"), expected)


def test_late_arriving_term_updates_only_later_terms_and_conflicting_extract_number_raises(
    spark, table, tmp_path
):
    def create_extract(*term_rows):
        rows = [
            {"row_id": row_id, "cuc": "c", "placa": plate, "periodo": month}
            for row_id, plate, month in term_rows
        ]
        return create_df_from_dicts(table, schemas.POLICY_TERMS, *rows)

    history = HistoryStore(spark, str(tmp_path))
    history.merge(
        create_extract((1, "A", 201501), (2, "A", 201701), (3, "B", 201701)), 1
    )
    for _ in range(2):
        history.merge(create_extract((4, "A", 201601), (5, "B", 201701)), 2)
    expected = [(1, "unchanged"), (4, "inserted"), (2, "updated"), (3, "unchanged")]
    assert_rows_equal(history.read().select("row_id", "change_kind"), expected)
    with pytest.raises(ValueError, match="number 2"):
        history.merge(create_extract((4, "A", 201601), (6, "B", 201801)), 2)


def read_latest_output(spark, label):
    return spark.read.parquet(str(get_latest_output_folder(spark, label)))


def test_intake_funnel_writes_dropped_rows_with_all_columns(spark, odd_folder):
    funnel_df = (
        policies.policy_intake_funnel(spark, odd_folder)
        .groupBy("outcome")
        .agg(F.sum("n_rows"))
    )
    dropped_df = read_latest_output(spark, "dropped-policies")
    assert "descrip" in dropped_df.columns
    is_accepted = F.col("outcome").isin("by_plate", "by_engine", "no_vehicle")
    assert_rows_equal(
        dropped_df.groupBy("outcome").count(), funnel_df.filter(~is_accepted)
    )


def test_column_roles_writes_numerical_and_categorical_projections(spark, odd_folder):
    role_rows = profiles.column_roles(spark, odd_folder).collect()
    for label, roles in {
        "numerical": ["numerical"],
        "categorical": ["ordinal", "nominal"],
    }.items():
        expected_columns = [
            row.column_name for row in role_rows if row.column_role in roles
        ]
        assert read_latest_output(spark, f"{label}-columns").columns == [
            "row_id",
            *expected_columns,
        ]


def test_downcast_output_matches_reported_types(spark, odd_folder):
    reported_types = (
        profiles.downcast_numeric(spark, odd_folder)
        .select("column_name", "new_type")
        .collect()
    )
    assert set(map(tuple, reported_types)) <= set(
        read_latest_output(spark, "narrow-policies").dtypes
    )


def test_encoded_output_matches_reported_code_counts(spark, odd_folder):
    codes_df = encoding.rare_category_codes(spark, odd_folder).filter(
        "column_name = 'giro'"
    )
    assert_rows_equal(
        read_latest_output(spark, "coded-policies").groupBy("giro_code").count(),
        codes_df.groupBy("code").sum("n_rows"),
    )


def test_malformed_lines_and_unparseable_values_are_quarantined(spark, table, tmp_path):
    lines = [
        (n, "parque/a.csv", text)
        for n, text in enumerate(["PLACA,ANCHO", "A,1.5", "B,2 m", "C,1,5"])
    ]
    archive_df = table("line_id bigint, file_path string, line_text string", lines)
    archive_df.write.parquet(str(tmp_path / "landing_lines.parquet"))
    output_folders = set()
    for query in (files.check_csv_deliveries, files.read_csv_typed):
        query(spark, str(tmp_path))
        output_folders.add(get_latest_output_folder(spark, "surplus-lines"))
        assert_rows_equal(
            read_latest_output(spark, "surplus-lines"), [("parque/a.csv", "C,1,5")]
        )
    assert len(output_folders) == 2
    assert_rows_equal(
        read_latest_output(spark, "unreadable-numbers"),
        [("parque/a.csv", "ANCHO", "2 m", 1)],
    )

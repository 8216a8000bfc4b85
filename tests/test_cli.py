from __future__ import annotations

import shutil

import pytest

from riskframe import cli
from riskframe.queries import evaluation_sql, streams_sql
from tests.helpers import assert_matches_sql, connect_duckdb


def test_query_command_runs_query_by_name(spark, odd_folder, tmp_path):
    cli.main(
        [
            "query",
            "evaluation.reserve_rmse",
            "--inputs",
            odd_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        evaluation_sql.RESERVE_RMSE,
        odd_folder,
    )


def test_profile_command_uses_custom_suffix(spark, tmp_path, capsys):
    (tmp_path / "cars.csv").write_text("COLOR\nROJO\nROJO\n")
    cli.main(["profile", str(tmp_path), "--suffix", ".profile.csv"])
    assert (
        "ROJO (2)" in capsys.readouterr().out
        and "ROJO (2)" in (tmp_path / "cars.profile.csv").read_text()
    )


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (["policy-intake"], "policies", streams_sql.STREAM_POLICY_INTAKE),
        (
            ["churn", "--as-of", "201811"],
            "churn_scores",
            streams_sql.STREAM_CHURN_UPSERT,
        ),
        (["report-profile"], "bureau_months", streams_sql.STREAM_COLUMN_PROFILE),
        (["rolling-balance"], "bureau_months", streams_sql.STREAM_ROLLING_BALANCE),
    ],
    ids=["policies", "churn", "profile", "balance"],
)
def test_stream_command_processes_available_files(
    spark, odd_folder, tmp_path, capsys, job, source, sql
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/{source}.parquet", tmp_path / "inbox")
    cli.main(
        [
            "stream",
            *job,
            "--arrivals",
            str(tmp_path / "inbox"),
            "--table",
            str(tmp_path / "table"),
        ]
    )
    assert (
        f"holds {len(connect_duckdb(odd_folder).execute(sql).fetchall()):,} rows"
        in capsys.readouterr().out
    )

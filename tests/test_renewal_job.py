"""End-to-end tests for the renewal job."""

from __future__ import annotations

import math
import shutil
import threading
from pathlib import Path

import pandas as pd
import pytest

from riskframe import cli
from riskframe.functions.rowwise import row_mean
from riskframe.models import boosting
from riskframe.models.features import FeatureSpace
from riskframe.models.trees import BoostedTrees
from riskframe.plans.risk_models import ANY_CLAIM, TARGETS, ModelSettings, RiskModels
from riskframe.queries import models, models_sql
from riskframe.sources.csv import UTF_8, Dialect
from riskframe.sources.datasets import MissingColumnsError, read_table
from riskframe.sources.snapshots import NoRecentSnapshotError
from tests.helpers import (
    assert_rows_equal,
    get_data_folder,
    connect_duckdb,
    get_latest_output_folder,
    rank_auc,
    settings,
)

LEAKAGE_COLUMNS = {
    "row_id",
    "cuc",
    "placa",
    "periodo",
    "perini",
    "duracion",
    "prima_emitida",
    "nro_siniestros",
    "mto_siniestro",
    "target1",
    "target2",
    "target3",
}


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def training_rows(folder):
    return (
        connect_duckdb(folder)
        .execute(models_sql.TRAINING_ROWS)
        .df()
        .set_index("row_id")
    )


@pytest.fixture(scope="module")
def scores(spark, folder):
    return (
        models.train_risk_models(spark, folder)
        .toPandas()
        .set_index(["target", "split_no"])
    )


@pytest.fixture(scope="module")
def scored(spark, folder, scores):
    return models.score_renewals(spark, folder)


def test_all_fifteen_models_are_validated_on_25_percent_holdout(scores, training_rows):
    n_rows = {
        "target1": len(training_rows),
        "target2": len(training_rows),
        "target3": (training_rows.target3 > 0).sum(),
    }
    assert sorted(scores.index) == [
        (target, split_no) for target in n_rows for split_no in range(1, 6)
    ]
    for (target, _), model in scores.iterrows():
        assert model.n_rows == n_rows[target] and abs(
            model.n_holdout - model.n_rows / 4
        ) <= 2 * math.sqrt(model.n_rows)
        assert 1 <= model.n_rounds <= models.ROUND_LIMIT
    assert (scores[scores.metric == "auc"].score > 0.6).all()
    assert (
        scores.loc["target3"].score.mean()
        < training_rows.target3[training_rows.target3 > 0].std()
    )


@pytest.mark.parametrize(
    ("query", "target"),
    [(models.large_claim_model, "target1"), (models.claim_frequency_model, "target2")],
)
def test_classifier_outperforms_input_score_baseline(
    spark, folder, scores, training_rows, query, target
):
    predictions = query(spark, folder).toPandas().set_index("row_id")
    assert predictions[target].sort_index().equals(training_rows[target].sort_index())
    holdout = predictions[predictions.in_holdout]
    assert rank_auc(holdout[target], holdout.prob) == pytest.approx(
        scores.score[target, 1]
    )
    assert rank_auc(holdout[target], holdout.prob) > rank_auc(
        holdout[target], training_rows.prob_f[holdout.index].fillna(0)
    )


def test_severity_model_outperforms_mean_baseline(spark, folder, training_rows):
    predictions = (
        models.claim_severity_model(spark, folder).toPandas().set_index("row_id")
    )
    assert predictions.target3.sort_index().equals(
        training_rows.target3[training_rows.target3 > 0].sort_index()
    )
    holdout = predictions[predictions.in_holdout]
    train_mean = predictions.target3[~predictions.in_holdout].mean()
    assert ((holdout.target3 - holdout.predicted) ** 2).mean(skipna=False) < (
        (holdout.target3 - train_mean) ** 2
    ).mean()


def test_learning_curve_best_round_matches_saved_model(spark, folder, scores):
    curve = models.boosting_early_stop(spark, folder).toPandas()
    (best,) = curve[curve.is_best].itertuples()
    assert (best.round_no, best.holdout_auc) == (
        scores.n_rounds[ANY_CLAIM, 1],
        curve.holdout_auc.max(),
    )
    assert list(curve.round_no) == list(
        range(1, min(best.round_no + 100, best.round_limit) + 1)
    )


def test_features_exclude_leakage_columns(spark, folder, scores):
    importances = models.feature_importance(spark, folder).toPandas()
    assert "prob_f" in set(importances.feature) and not LEAKAGE_COLUMNS & set(
        importances.feature
    )
    assert importances.importance.sum() == pytest.approx(1)
    sorted_importances = importances.sort_values(
        ["importance", "feature_no"], ascending=[False, True]
    )
    assert list(sorted_importances.place) == list(range(1, len(importances) + 1))


def test_ml_attribute_metadata_lists_only_categorical_features():
    feature_space = FeatureSpace(
        [*[f"note__{i}" for i in range(600)], "kind"], {"kind": 4}
    )
    assert feature_space.attributes() == {
        "ml_attr": {
            "attrs": {"nominal": [{"idx": 600, "num_vals": 5}]},
            "num_attrs": 601,
        }
    }


def test_rejects_outcome_column_as_feature(spark, folder):
    with pytest.raises(ValueError, match="nro_siniestros"):
        RiskModels(
            models.get_or_train_models(spark, folder).table,
            ModelSettings(features=("edad", "nro_siniestros")),
        )


def test_model_generalizes_out_of_time(spark, folder, scores):
    results = (
        models.evaluate_out_of_time(spark, folder).toPandas().set_index("test_name")
    )
    assert tuple(results.loc["recent", ["first_period", "last_period"]]) == (
        201706,
        201811,
    )
    assert (
        results.n_rows[["test1", "test2", "test3"]].sum() == results.n_rows["test_all"]
    )
    assert results.auc["recent"] > 0.6
    roc_points = spark.read.parquet(
        str(get_latest_output_folder(spark, "out-of-time") / "roc_points")
    ).toPandas()
    assert (
        roc_points.groupby("test_name").n_true_positive.max().to_dict()
        == results.n_positive.to_dict()
    )


def test_every_plate_due_for_renewal_has_expected_loss(scored, folder, training_rows):
    assert_rows_equal(
        scored.select("placa", "cuc", "row_id", "churn_prob"),
        connect_duckdb(folder).execute(models_sql.PLATES_TO_SCORE).fetchall(),
    )
    losses = scored.toPandas()
    assert losses.prob2.between(0, 1).all() and losses.ppr.equals(
        losses.prob2 * losses.prob3
    )
    assert 0.5 < losses.ppr.mean() / training_rows.target3.mean() < 2


@pytest.fixture
def fitted(monkeypatch):
    """Spy on ``boosting.fit`` and return a list that records the label of each subsequent call."""
    original_fit, labels = boosting.fit, []

    def spy_fit(*args, label, **kwargs):
        labels.append(label)
        return original_fit(*args, label=label, **kwargs)

    monkeypatch.setattr(boosting, "fit", spy_fit)
    return labels


def test_full_run_retrains_and_matches_separate_train_and_score_steps(spark, fitted):
    folder = get_data_folder("sf0.001")
    with settings(spark, {models.ROUND_LIMIT_SETTING: 3}):
        models.train_risk_models(spark, folder)
        scored_df = models.score_renewals(spark, folder)
        assert_rows_equal(
            models.renewal_loss_run(spark, folder),
            scored_df.selectExpr("placa", "'ren_enero2019'", "ppr"),
        )
    assert len(fitted) == 15 + 15
    holdout_scores_df = spark.read.parquet(
        str(get_latest_output_folder(spark, "monthly-job") / "models/holdout_scores")
    )
    assert_rows_equal(holdout_scores_df.select("ended_by"), [("round_limit",)] * 15)


def test_cli_starts_scoring_stream(spark, folder, scored, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{folder}/renewals.parquet", tmp_path / "inbox")
    path_args = [
        "--arrivals",
        str(tmp_path / "inbox"),
        "--table",
        str(tmp_path / "scores"),
        "--inputs",
        folder,
    ]
    cli.main(
        [
            "stream",
            "renewal-scores",
            *path_args,
            "--work",
            models.get_or_train_models(spark, folder).table.work_folder,
        ]
    )
    assert f"holds {scored.count()} rows" in capsys.readouterr().out


def test_ensemble_scores_equal_mean_of_per_model_scores(spark, folder, scored):
    per_model_df = models.renewal_scores_per_model(spark, folder)
    assert len(per_model_df.columns) == 3 + 15
    means = [
        row_mean([f"{name}_{k}" for k in range(1, 6)]) for name in ("prob2", "prob3")
    ]
    assert_rows_equal(
        per_model_df.select("placa", *means), scored.select("placa", "prob2", "prob3")
    )


def test_backtest_upper_deciles_have_higher_actual_loss(spark, folder, scores):
    deciles = (
        models.expected_loss_backtest(spark, folder).toPandas().sort_values("band")
    )
    test_terms = (
        connect_duckdb(folder)
        .execute(f"FROM ({models_sql.BUILD_TRAINING_TABLE}) WHERE perini > 201705")
        .df()
    )
    assert (
        list(deciles.band) == list(range(1, 11))
        and deciles.n_terms.max() - deciles.n_terms.min() <= 1
    )
    assert (deciles.n_terms.sum(), deciles.actual_loss.sum()) == (
        len(test_terms),
        pytest.approx(test_terms.target3.sum()),
    )
    assert (
        deciles.expected_loss.is_monotonic_increasing
        and deciles.actual_loss[5:].sum() > deciles.actual_loss[:5].sum()
    )


def test_downgrade_model_scores_only_periods_after_training_cutoff(spark):
    folder = get_data_folder("sf0.1")
    predictions_df = models.credit_downgrade_model(spark, folder)
    expected = (
        connect_duckdb(folder)
        .execute(f"FROM ({models_sql.DOWNGRADE_EXAMPLES}) WHERE periodo > 201712")
        .fetchall()
    )
    assert_rows_equal(predictions_df.drop("prob"), expected)
    pdf = predictions_df.toPandas()
    assert rank_auc(pdf.downgraded, pdf.prob) >= 0.7
    output_folder = get_latest_output_folder(spark, "downgrade-model")
    assert BoostedTrees.load(spark, str(output_folder / "model.json")).features.n_codes
    assert spark.read.parquet(str(output_folder / "auc")).first().auc == pytest.approx(
        rank_auc(pdf.downgraded, pdf.prob)
    )
    assert spark.read.parquet(str(output_folder / "cutoffs")).count() == 20


@pytest.fixture
def inputs(odd_folder, tmp_path):
    return Path(shutil.copytree(odd_folder, tmp_path / "inputs"))


def run(input_folder, *options):
    work_folder = input_folder.parent / "work"
    cli.main(
        [
            "renewals",
            "--inputs",
            str(input_folder),
            "--work",
            str(work_folder),
            "--as-of",
            "201811",
            "--round-limit",
            "2",
            *options,
        ]
    )
    return pd.concat(
        pd.read_csv(part, keep_default_na=False)
        for part in (work_folder / "results/ren_enero2019.csv").glob("part-*")
    )


def test_invalid_input_fails_before_writing_output(spark, inputs):
    pd.read_parquet(inputs / "vehicles.parquet").drop(columns="motor").to_parquet(
        inputs / "partial.parquet"
    )
    with pytest.raises(MissingColumnsError, match="motor"):
        run(inputs, "--vehicles", "partial")
    with pytest.raises(FileNotFoundError, match="absent"):
        run(inputs, "--renewals", "absent")
    with pytest.raises(NoRecentSnapshotError):
        run(inputs, "--as-of", "202001")
    assert not (inputs.parent / "work").exists()

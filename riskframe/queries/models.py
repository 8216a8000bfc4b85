"""Queries for the renewal job, its phases and its models.

Within a Spark application, these queries share one work folder per input folder, like the phases of a production run.
Each query always recomputes its own phase and reuses upstream outputs from that folder if they were fully written.
End-to-end queries run every phase in their own work folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.expressions import create_literal_df
from riskframe.models.boosting import BoostingSettings
from riskframe.models.trees import rank_features
from riskframe.plans import downgrades, renewal_run, schemas, scoring, training_table
from riskframe.plans.risk_models import (
    ANY_CLAIM,
    CLAIM_AMOUNT,
    LARGE_CLAIM,
    ModelSettings,
    RiskModels,
)
from riskframe.queries.settings import AS_OF
from riskframe.sources.datasets import Datasets
from riskframe.workspace import get_application_folder, generate_folder_path

ROUND_LIMIT_SETTING = "spark.riskframe.roundLimit"
# Enough boosting rounds to train a reasonable model in minutes. Production runs allow up to 5,000.
ROUND_LIMIT = 120
INITIAL_LOAD_CUTOFF = "2018-06-01 00:00"
_FIRST_SPLIT = 1


def get_run_settings(spark: SparkSession) -> renewal_run.RunSettings:
    """Return the settings for these queries. The session's ``ROUND_LIMIT_SETTING`` overrides ``ROUND_LIMIT``."""
    boosting = BoostingSettings(round_limit=_get_round_limit(spark, ROUND_LIMIT))
    return renewal_run.RunSettings(
        training_table.TableSettings(AS_OF), ModelSettings(boosting)
    )


def _get_round_limit(spark: SparkSession, default: int) -> int:
    return int(spark.conf.get(ROUND_LIMIT_SETTING, str(default)))


def _work_folder(spark: SparkSession, sf_dir: str) -> str:
    path_hash = hashlib.sha256(
        storage.qualify_path(spark, sf_dir).encode()
    ).hexdigest()[:12]
    return storage.join(get_application_folder(spark), f"renewal-job-{path_hash}")


def get_or_train_models(spark: SparkSession, sf_dir: str, *targets: str) -> RiskModels:
    """Return an input folder's model store, building the training table and ensembles for ``targets`` if needed."""
    settings = get_run_settings(spark)
    table = training_table.build(
        Datasets(spark, sf_dir),
        _work_folder(spark, sf_dir),
        settings.table,
        resume=True,
    )
    models = RiskModels(table, settings.models)
    models.train(targets, resume=True)
    return models


def _fit_single_model(
    spark: SparkSession, sf_dir: str, target: str, resume: bool = False
) -> RiskModels:
    models = get_or_train_models(spark, sf_dir)
    models.train([target], [_FIRST_SPLIT], resume)
    return models


def build_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the training table, and return a representative subset of its columns."""
    work_folder = generate_folder_path(spark, "training-table")
    table = training_table.build(
        Datasets(spark, sf_dir), work_folder, get_run_settings(spark).table
    )
    return table.rows.select(
        *(
            "row_id",
            "cuc",
            "placa",
            "periodo",
            "perini",
            "duracion",
            "target1",
            "target2",
            "target3",
        ),
        *(
            "flag_renovacion",
            "nro_siniestros_1",
            "nro_renovaciones",
            "recencia",
            "mto_siniestro_promedio",
        ),
        *(
            "nse_interno",
            "grado_instruccion",
            "edad",
            "saldo_sbs_d1",
            "saldo_veh_sbs_null",
        ),
        *(
            "vehicle_row_id",
            "puertas",
            "auto_diff",
            "modelo_code",
            "dep_per_code",
            "tipcandes_code",
            "n_tokens",
        ),
    )


def claim_frequency_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model of the probability that a term has any claim, and score every training row."""
    return _fit_single_model(spark, sf_dir, ANY_CLAIM).training_predictions(
        ANY_CLAIM, _FIRST_SPLIT, "prob"
    )


def large_claim_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model of the probability that a term's claim amount exceeds 4,000, and score every training row."""
    return _fit_single_model(spark, sf_dir, LARGE_CLAIM).training_predictions(
        LARGE_CLAIM, _FIRST_SPLIT, "prob"
    )


def claim_severity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a severity model on terms with a claim amount, and predict the amount for each of them."""
    return _fit_single_model(spark, sf_dir, CLAIM_AMOUNT).training_predictions(
        CLAIM_AMOUNT, _FIRST_SPLIT, "predicted"
    )


def boosting_early_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the claim model's holdout AUC for each boosting round up to early stopping."""
    models = _fit_single_model(spark, sf_dir, ANY_CLAIM)
    round_limit = models.settings.boosting.round_limit
    best_round = models.load(ANY_CLAIM, _FIRST_SPLIT).best_round
    curve = enumerate(models.learning_curve(ANY_CLAIM, _FIRST_SPLIT), start=1)
    rounds = [
        (round_no, round_limit, auc, round_no == best_round) for round_no, auc in curve
    ]
    return create_literal_df(
        spark,
        rounds,
        "round_no int, round_limit int, holdout_auc double, is_best boolean",
    )


def evaluate_out_of_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute AUC and Gini for the saved claim model on terms that started after its training period."""
    models = _fit_single_model(spark, sf_dir, ANY_CLAIM, resume=True)
    return models.evaluate_out_of_time(
        ANY_CLAIM, _FIRST_SPLIT, generate_folder_path(spark, "out-of-time")
    )


def train_risk_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save five models per target (large claim, any claim, claim amount), and return their metrics."""
    return get_or_train_models(spark, sf_dir).train_all().drop("ended_by")


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by mean importance across the five saved claim models."""
    return rank_features(
        spark, get_or_train_models(spark, sf_dir, ANY_CLAIM).ensemble(ANY_CLAIM)
    )


def score_renewals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the claim probability, claim amount, expected loss and churn score for each plate due for renewal."""
    datasets = Datasets(spark, sf_dir)
    renewals = datasets.read("renewals", schemas.RENEWALS)
    persons = datasets.read("persons", schemas.PERSONS)
    churn_scores = datasets.read_latest("churn_scores", schemas.CHURN_SCORES, AS_OF)
    models = get_or_train_models(spark, sf_dir, ANY_CLAIM, CLAIM_AMOUNT)
    return scoring.score_renewals(
        models,
        renewals,
        persons,
        churn_scores,
        AS_OF,
        generate_folder_path(spark, "renewal-scores"),
    )


def renewal_scores_per_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every plate due for renewal with each of the 15 saved models, to show ensemble uncertainty."""
    datasets = Datasets(spark, sf_dir)
    renewals = datasets.read("renewals", schemas.RENEWALS)
    persons = datasets.read("persons", schemas.PERSONS)
    models = get_or_train_models(spark, sf_dir, LARGE_CLAIM, ANY_CLAIM, CLAIM_AMOUNT)
    return scoring.Scorer(models, with_large_claims=True).score_per_model(
        scoring.due_terms(models, renewals, persons)
    )


def expected_loss_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare expected and actual losses by expected-loss decile for terms after the training period."""
    return scoring.backtest(get_or_train_models(spark, sf_dir, ANY_CLAIM, CLAIM_AMOUNT))


def renewal_loss_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all three phases of the monthly job and read back the expected loss for each plate due for renewal."""
    work_folder = generate_folder_path(spark, "monthly-job")
    output_folder = generate_folder_path(spark, "expected-losses")
    renewal_run.run(
        Datasets(spark, sf_dir), work_folder, get_run_settings(spark), output_folder
    )
    return scoring.read_result(spark, output_folder, AS_OF)


def score_without_retraining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on policy rows loaded before June 2018, then score the renewal list using all rows without retraining."""
    datasets = Datasets(spark, sf_dir)
    settings = get_run_settings(spark)
    work_folder = generate_folder_path(spark, "old-extract")
    initial_table = training_table.build(
        datasets,
        work_folder,
        replace(settings.table, loaded_before=INITIAL_LOAD_CUTOFF),
    )
    RiskModels(initial_table, settings.models).train([ANY_CLAIM, CLAIM_AMOUNT])

    encoded_columns = ("modelo_code", "dep_per_code", "tipcandes_code", "n_tokens")
    output_folder = generate_folder_path(spark, "expected-losses")
    scored = renewal_run.rescore(
        datasets,
        work_folder,
        settings,
        output_folder,
        keep=["loaded_at", *encoded_columns],
    )
    is_new = F.expr(f"loaded_at >= TIMESTAMP_NTZ '{INITIAL_LOAD_CUTOFF}' AS is_new")
    return scored.select(
        "placa", "cuc", "row_id", is_new, *encoded_columns, "prob2", "prob3", "ppr"
    )


def credit_downgrade_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of a next-month rating downgrade for each customer-month in good standing after 2017."""
    reports = (
        Datasets(spark, sf_dir)
        .read("bureau_months", schemas.CREDIT_REPORTS)
        .select(*schemas.CREDIT_REPORTS)
    )
    settings = replace(
        downgrades.DEFAULT_BOOSTING_SETTINGS,
        round_limit=_get_round_limit(
            spark, downgrades.DEFAULT_BOOSTING_SETTINGS.round_limit
        ),
    )
    return downgrades.fit_and_evaluate(
        reports, 201712, generate_folder_path(spark, "downgrade-model"), settings
    )

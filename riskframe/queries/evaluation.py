"""Queries that evaluate existing scores and claim reserves against actual outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import threshold_flag
from riskframe.functions.periods import period_year
from riskframe.operators import metrics
from riskframe.sources.datasets import read_table


def _has_claim() -> Column:
    return F.col("nro_siniestros") > 0


def threshold_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each churn score to a binary flag at a threshold of 0.5."""
    scores = read_table(spark, sf_dir, "churn_scores")
    return scores.select("row_id", "p_auto", threshold_flag("prob", 0.5).alias("flag"))


def threshold_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recall, accuracy and precision of the claim score at 100 thresholds."""
    policies = read_table(spark, sf_dir, "policies")
    return metrics.threshold_metrics(
        policies, _has_claim(), "prob_f", metrics.evenly_spaced_cutoffs(0.01)
    )


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the claim score, with one point per distinct score."""
    return metrics.roc_curve(
        read_table(spark, sf_dir, "policies"), _has_claim(), "prob_f"
    )


def auc_gini(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact AUC and Gini coefficient of the claim score."""
    return metrics.auc(
        read_table(spark, sf_dir, "policies"), _has_claim(), "prob_f"
    ).drop("mean_score")


def auc_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and AUC of the claim score per month."""
    return metrics.auc(
        read_table(spark, sf_dir, "policies"), _has_claim(), "prob_f", by="periodo"
    ).drop("gini")


def approx_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the claim score's AUC and Gini per sales channel to within 0.002, without sorting the rows."""
    return metrics.approx_auc(
        read_table(spark, sf_dir, "policies"), _has_claim(), "prob_f", by="tipcandes"
    )


def reserve_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE of claim reserves against paid amounts per year."""
    reserves_df = read_table(spark, sf_dir, "policies").filter("mto_reserva > 0")
    amounts_df = reserves_df.select(
        period_year("periodo").alias("period_year"), "mto_siniestro", "mto_reserva"
    )
    return metrics.rmse(
        amounts_df, outcome="mto_siniestro", forecast="mto_reserva", by="period_year"
    )

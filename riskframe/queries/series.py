"""Time series statistics per customer, plate or sales channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import windows
from riskframe.plans import credit
from riskframe.sources.datasets import read_table
from riskframe.workspace import materialize

_ROW_ORDER = ("periodo", "row_id")
_REPORT_ORDER = ("periodo", "report_id")


def _read_deduplicated_reports(
    spark: SparkSession, sf_dir: str, *value_columns: str
) -> DataFrame:
    """Read and deduplicate credit reports. Redelivered reports are exact duplicates, so ``distinct`` is sufficient."""
    reports_df = read_table(spark, sf_dir, "bureau_months").select(
        "report_id", "id_unico", "periodo", *value_columns
    )
    return materialize(reports_df.distinct(), "reports")


def rolling_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling sums of premiums and claims over each customer's last twelve policy rows."""
    outputs = {"prima_sum": "prima_emitida", "siniestros_sum": "nro_siniestros"}
    policies_df = read_table(spark, sf_dir, "policies").select(
        "cuc", *_ROW_ORDER, *outputs.values()
    )
    return windows.rolling(
        policies_df, "sum", outputs, "cuc", _ROW_ORDER, window=12
    ).select("row_id", *outputs)


def rolling_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling means of debt and income over each customer's last six credit reports."""
    outputs = {"saldo_mean": "saldo_sbs", "ingreso_mean": "ingreso"}
    reports_df = _read_deduplicated_reports(spark, sf_dir, *outputs.values())
    return windows.rolling(
        reports_df, "mean", outputs, "id_unico", _REPORT_ORDER, window=6
    ).select("report_id", *outputs)


def expanding_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running totals of premiums, reserves and claims over each customer's full history."""
    outputs = {
        "prima_total": "prima_emitida",
        "reserva_total": "mto_reserva",
        "siniestros_total": "nro_siniestros",
    }
    policies_df = read_table(spark, sf_dir, "policies").select(
        "cuc", *_ROW_ORDER, *outputs.values()
    )
    return windows.expanding(policies_df, "sum", outputs, "cuc", _ROW_ORDER).select(
        "row_id", *outputs
    )


def expanding_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running mean claim count and reserve per sales channel (few keys, each with a very long series)."""
    outputs = {"siniestros_mean": "nro_siniestros", "reserva_mean": "mto_reserva"}
    policies_df = read_table(spark, sf_dir, "policies").select(
        "tipcandes", *_ROW_ORDER, *outputs.values()
    )
    return windows.expanding(
        policies_df, "mean", outputs, "tipcandes", _ROW_ORDER
    ).select("row_id", *outputs)


def trailing_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth each plate's churn probability with a moving average of its last three scores."""
    scores_df = read_table(spark, sf_dir, "churn_scores")
    smoothed_df = windows.trailing_mean(
        scores_df, {"prob_mean": "prob"}, "p_auto", _ROW_ORDER, window=3
    )
    return smoothed_df.select("row_id", "prob_mean")


def fill_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill, then forward-fill, missing values in each customer's credit reports."""
    value_columns = ("ingreso", "linea_tcmax", "cal_gral")
    return windows.backfill_then_forward_fill(
        _read_deduplicated_reports(spark, sf_dir, *value_columns),
        value_columns,
        "id_unico",
        _REPORT_ORDER,
    )


def missed_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing months between each customer's consecutive credit reports."""
    return credit.find_reporting_gaps(read_table(spark, sf_dir, "bureau_months"))


def credit_trend_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one row of credit features per customer, comparing recent debt with its long-run average."""
    return credit.build_trend_features(read_table(spark, sf_dir, "bureau_months"))


def credit_snapshots_for_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each policy row's debt snapshots and their differences from the monthly credit reports."""
    policies_df, persons_df, reports_df = (
        read_table(spark, sf_dir, name)
        for name in ("policies", "persons", "bureau_months")
    )
    return credit.build_debt_snapshots(policies_df, persons_df, reports_df)

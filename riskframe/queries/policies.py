"""Transformations from raw policy rows to model features, each exposed as a standalone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import rowwise
from riskframe.operators import splits
from riskframe.operators.joins import prefiltered_join
from riskframe.plans import claims, customers, schemas, terms
from riskframe.plans.history_store import HistoryStore
from riskframe.queries.settings import AS_OF
from riskframe.sources.datasets import read_table
from riskframe.workspace import generate_folder_path, store


def _read_policy_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "policies").select(*schemas.POLICY_TERMS)


def _read_terms_with_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims.with_claim_history(
        terms.deduplicate_terms(
            terms.with_modelled_amount(_read_policy_terms(spark, sf_dir))
        )
    )


def clean_policy_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records for annual terms with a valid premium, with their parsed months, duration and claim amounts."""
    period_columns = ("perini", "perfin", "peranu_pol", "peranu_cert", "duracion")
    cleaned = terms.clean_terms(_read_policy_terms(spark, sf_dir))
    return cleaned.select(
        "row_id",
        *terms.TERM_KEY,
        *period_columns,
        "mto_siniestro_pagado",
        "mto_siniestro",
    )


def attach_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each term to the vehicle registry on plate, or on engine number when the plate is null."""
    policy_terms = _read_policy_terms(spark, sf_dir)
    vehicles = read_table(spark, sf_dir, "vehicles")
    joined = terms.with_vehicles(
        terms.deduplicate_terms(policy_terms), vehicles, like=policy_terms
    )
    vehicle_columns = (
        *schemas.VEHICLE_CATEGORIES,
        "anho_fab",
        "puertas",
        "asientos",
        "auto_diff",
    )
    return joined.select(
        "row_id", *terms.TERM_KEY, "vehicle_row_id", "matched_by", *vehicle_columns
    )


def policy_intake_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate row counts and premiums by month and outcome (drop reason or vehicle match type)."""
    outcomes = terms.intake_outcomes(
        _read_policy_terms(spark, sf_dir), read_table(spark, sf_dir, "vehicles")
    )
    outcomes = store(outcomes, generate_folder_path(spark, "intake-outcomes"))
    dropped = outcomes.filter("is_dropped").select("row_id", "outcome")
    dropped = prefiltered_join(read_table(spark, sf_dir, "policies"), dropped, "row_id")
    store(dropped, generate_folder_path(spark, "dropped-policies"))
    return outcomes.groupBy("periodo", "outcome").agg(
        F.count("*").alias("n_rows"),
        F.expr("coalesce(sum(prima_emitida), 0) AS prima_total"),
    )


def claim_history_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's targets and the lagged claim counts and amounts from the vehicle's previous seven terms."""
    history = claims.with_targets(_read_terms_with_history(spark, sf_dir))
    return history.select(
        "row_id",
        *claims.COUNT_LAGS,
        *claims.AMOUNT_LAGS,
        "flag_renovacion",
        *claims.TARGETS,
    )


def claim_history_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the seven terms preceding each term: renewal count, claim totals, averages and claim recency."""
    return _read_terms_with_history(spark, sf_dir).select(
        "row_id", *claims.HISTORY_STATS
    )


def merge_claim_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the claim history from rows loaded before June 2018, merge in the later rows and return the result."""
    policies = read_table(spark, sf_dir, "policies").select(
        *schemas.POLICY_TERMS, "loaded_at"
    )
    is_initial_load = F.expr("loaded_at < TIMESTAMP_NTZ '2018-06-01 00:00:00'")
    history = HistoryStore(spark, generate_folder_path(spark, "claim-history"))
    history.merge(policies.filter(is_initial_load), extract_no=1)
    history.merge(policies.filter(~is_initial_load), extract_no=2)
    return history.read().select(
        "row_id",
        "nro_renovaciones",
        "nro_siniestros_total",
        "mto_siniestro_total",
        "recencia",
        "change_kind",
    )


def ordinal_scales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal-encode the socioeconomic levels, credit ratings, sex and segment of each policy row."""
    return customers.encode_ordinals(
        read_table(spark, sf_dir, "policies").select(
            "row_id", *customers.ORDINAL_LEVELS
        )
    )


def customer_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the education level, age, home province and employer province for each policy row."""
    demographics = customers.with_demographics(
        read_table(spark, sf_dir, "policies"), year=AS_OF // 100
    )
    return demographics.select(
        "row_id", "grado_instruccion", "edad", "dep_per", "dep_emp"
    )


def credit_snapshot_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each policy row's 29 current credit measures and their 6-, 12- and 24-month deltas."""
    policies = read_table(spark, sf_dir, "policies")
    return customers.with_credit_features(policies).selectExpr(
        "row_id", *customers.CREDIT_FEATURES
    )


def row_wise_snapshot_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null and non-null credit snapshots per policy row, and add row-wise sums and means for three measures."""
    snapshot_columns = schemas.snapshot_column_names(*schemas.CREDIT_MEASURES)
    stat_columns = [
        stat_fn(schemas.snapshot_column_names(measure)).alias(f"{measure}_{name}")
        for measure in ("saldo_sbs", "saldo_veh_sbs", "ingreso")
        for name, stat_fn in (("sum", rowwise.row_sum), ("mean", rowwise.row_mean))
    ]
    policies = read_table(spark, sf_dir, "policies").withColumn(
        "n_null", rowwise.row_null_count(snapshot_columns)
    )
    return policies.select(
        "row_id",
        "n_null",
        (len(snapshot_columns) - F.col("n_null")).alias("n_filled"),
        *stat_columns,
    )


def out_of_time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each annual term starts in the training period and in each out-of-time test period."""
    return splits.TimeSplit().flag(
        terms.clean_terms(_read_policy_terms(spark, sf_dir)).select("row_id", "perini"),
        "perini",
    )


def repeated_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each policy row is held out in each of five independent, reproducible 75/25 splits."""
    return splits.repeated_holdout(
        read_table(spark, sf_dir, "policies").select("row_id"), "row_id"
    )

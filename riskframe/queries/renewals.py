"""Queries over renewals and churn score snapshots that do not require a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import nullify_nans
from riskframe.operators.dedupe import first_per_key_with_max
from riskframe.operators.splits import get_latest_period
from riskframe.plans import churn, claims, renewals, schemas, terms
from riskframe.queries.settings import AS_OF
from riskframe.sources import snapshots
from riskframe.sources.datasets import read_table
from riskframe.workspace import materialize, generate_folder_path

_CHURN_COLUMNS = ("row_id", "periodo", "p_auto", "prob", "canal")


def resolve_renewal_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each renewal's person ID to a customer key, dropping unmatched IDs."""
    resolved_df = renewals.resolve_customers(
        read_table(spark, sf_dir, "renewals"), read_table(spark, sf_dir, "persons")
    )
    return resolved_df.select("id_asegurado", "cuc", "placa")


def renewal_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the term to score for each plate due for renewal, shifting its claim history forward by one term."""
    policies_df = terms.clean_terms(
        read_table(spark, sf_dir, "policies").select(*schemas.POLICY_TERMS)
    )
    policies_df = policies_df.select(
        "row_id", *terms.TERM_KEY, "perini", "nro_siniestros", "mto_siniestro"
    )
    terms_df = materialize(terms.deduplicate_terms(policies_df), "terms")
    due_cars_df = renewals.due_cars(
        read_table(spark, sf_dir, "renewals"), read_table(spark, sf_dir, "persons")
    )
    cohort_df = renewals.cohort(
        terms_df, due_cars_df, get_latest_period(terms_df, "perini")
    )
    history_columns = ("flag_renovacion", *claims.COUNT_LAGS, *claims.AMOUNT_LAGS)
    return cohort_df.select("placa", "cuc", "row_id", "periodo", *history_columns)


def renewal_batch_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one folder per renewal batch and return each renewal with its due month and batch."""
    renewals_df = read_table(spark, sf_dir, "renewals").select(
        "id_asegurado", "placa", "periodo"
    )
    return renewals.write_batches(
        renewals_df, generate_folder_path(spark, "renewal-batches")
    )


def latest_churn_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write churn scores partitioned by month and read back the latest snapshot within the last six months."""
    snapshots_path = generate_folder_path(spark, "churn-months")
    snapshots.write_snapshots(read_table(spark, sf_dir, "churn_scores"), snapshots_path)
    return nullify_nans(
        snapshots.read_latest_snapshot(spark, snapshots_path, AS_OF).select(
            *_CHURN_COLUMNS
        )
    )


def churn_max_per_plate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each churn snapshot by plate, keeping the first row and assigning it the plate's max probability."""
    scores_df = read_table(spark, sf_dir, "churn_scores").select(*_CHURN_COLUMNS)
    return first_per_key_with_max(
        scores_df, "p_auto", "row_id", "prob", within="periodo"
    )


def renewal_churn_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customers and plates due for renewal with their latest churn probabilities."""
    renewals_df, persons_df, scores_df = (
        read_table(spark, sf_dir, name)
        for name in ("renewals", "persons", "churn_scores")
    )
    return churn.worklist(renewals_df, persons_df, scores_df, AS_OF)

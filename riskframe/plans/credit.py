"""Features derived from monthly customer credit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.periods import (
    is_valid_period,
    month_index,
    period_gap,
    period_month,
    period_year,
    shift_period,
)
from riskframe.functions.rowwise import row_null_count
from riskframe.operators.cleaning import nullify_nans, compute_snapshot_deltas
from riskframe.operators.dedupe import last_per_key
from riskframe.operators.joins import lookup_join
from riskframe.operators.windows import (
    DEFAULT_MIN_PERIODS,
    backfill_then_forward_fill,
    with_lags,
    rolling,
)
from riskframe.plans.schemas import SNAPSHOT_OFFSETS, snapshot_column_names

RECENT_MONTHS = 6


def filter_valid_reports(reports_df: DataFrame) -> DataFrame:
    """Keep reports with a customer ID and a valid period, and replace NaN with null."""
    return nullify_nans(
        reports_df.filter(F.col("id_unico").isNotNull() & is_valid_period("periodo"))
    )


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Keep the latest valid report, by ``report_id``, for each customer and month.

    Each customer's resulting series is short, regardless of how many reports they had.
    """
    return last_per_key(
        filter_valid_reports(reports_df), ["id_unico", "periodo"], "report_id"
    )


def find_reporting_gaps(reports_df: DataFrame) -> DataFrame:
    """For each customer and reported month, return the previous reported month and the number of months missed."""
    periods_df = (
        filter_valid_reports(reports_df).select("id_unico", "periodo").distinct()
    )
    return with_lags(
        periods_df, "periodo", "id_unico", "periodo", depth=1, short=True
    ).select(
        "id_unico",
        "periodo",
        period_year("periodo").alias("period_year"),
        period_month("periodo").alias("period_month"),
        F.col("periodo_1").alias("previous_periodo"),
        period_gap("periodo", "periodo_1").alias("n_missed"),
    )


def build_trend_features(reports_df: DataFrame) -> DataFrame:
    """Aggregate per customer: report coverage, latest gap-filled debt and income, and recent and overall mean debt."""
    filled_df = backfill_then_forward_fill(
        deduplicate_reports(reports_df),
        ["saldo_sbs", "ingreso"],
        "id_unico",
        "periodo",
        short=True,
    )
    rolling_df = rolling(
        filled_df,
        "mean",
        {"saldo_recent": "saldo_sbs"},
        "id_unico",
        "periodo",
        RECENT_MONTHS,
        short=True,
    )
    span_months = month_index(F.max("periodo")) - month_index(F.min("periodo")) + 1
    customers_df = rolling_df.groupBy("id_unico").agg(
        F.max("periodo").alias("last_periodo"),
        F.count("*").cast("int").alias("n_months"),
        (span_months - F.count("*")).cast("int").alias("n_missed"),
        F.max_by("saldo_sbs", "periodo").alias("saldo_last"),
        F.max_by("ingreso", "periodo").alias("ingreso_last"),
        F.max_by("saldo_recent", "periodo").alias(f"saldo_mean_{RECENT_MONTHS}"),
        F.when(F.count("saldo_sbs") >= DEFAULT_MIN_PERIODS, F.avg("saldo_sbs")).alias(
            "saldo_mean_all"
        ),
    )
    return customers_df.withColumn(
        "debt_to_income", F.try_divide("saldo_last", "ingreso_last")
    )


def build_debt_snapshots(
    policies_df: DataFrame, persons_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """For each policy row, return the customer's reported debt 0, 6, 12 and 24 months earlier, plus the deltas.

    Reports are pivoted to one row per customer and applicable booking month. Policies then need only a single
    join, which avoids a many-to-many fan-out between a customer's policy rows and reports.
    """
    customer_ids_df = persons_df.selectExpr("id_persona AS id_unico", "cuc").dropna()
    monthly_df = deduplicate_reports(
        reports_df.select("report_id", "id_unico", "periodo", "saldo_sbs")
    )
    customer_reports_df = lookup_join(
        customer_ids_df.distinct(),
        monthly_df,
        "id_unico",
        "cuc",
        "inner",
        like=customer_ids_df,
    )
    exploded_df = customer_reports_df.withColumn(
        "age", F.explode(F.lit(list(SNAPSHOT_OFFSETS)))
    )
    shifted_df = exploded_df.withColumn(
        "periodo", shift_period("periodo", F.col("age"))
    ).filter(is_valid_period("periodo"))
    snapshots_df = shifted_df.groupBy("cuc", "periodo").agg(
        *[
            F.expr(
                f"max_by(saldo_sbs, if(age = {offset}, report_id, NULL)) AS saldo_{offset}"
            )
            for offset in SNAPSHOT_OFFSETS
        ]
    )
    terms_df = policies_df.select("row_id", "cuc", "periodo")
    joined_df = lookup_join(
        terms_df, snapshots_df, ["cuc", "periodo"], spread_by="row_id"
    ).drop("cuc", "periodo")
    with_null_count_df = joined_df.withColumn(
        "n_null", row_null_count(snapshot_column_names("saldo"))
    )
    return compute_snapshot_deltas(
        with_null_count_df, "saldo", SNAPSHOT_OFFSETS, keep_snapshots=True
    )

"""Column-level cleaning queries: missing-value markers, recoding, identifiers and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import dates
from riskframe.functions.periods import date_to_period
from riskframe.functions.text import composite_key, trim_upper, zero_pad
from riskframe.operators import cleaning, columns
from riskframe.sources.datasets import read_table


def null_missing_markers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace missing-value markers with null in the vehicle string columns, and count the replacements per row."""
    vehicles = read_table(spark, sf_dir, "vehicles")
    return cleaning.nullify_missing(
        vehicles.select("row_id", *columns.get_string_columns(vehicles)),
        count_as="n_nulled",
    )


def apply_per_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim and uppercase the vehicle string columns."""
    vehicles = read_table(spark, sf_dir, "vehicles")
    return columns.apply_per_column(
        vehicles, trim_upper, columns.get_string_columns(vehicles), keep="row_id"
    )


def replace_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recode vehicle colour and class synonyms, and replace manufacturing year 0 with null."""
    replacements = {
        "color1": {"PLATEADO": "PLATA", "PLATA": "GRIS", "PLOMO": "GRIS"},
        "clase": {"PICK UP": "CAMIONETA", "CAMIONETA RURAL": "CAMIONETA"},
        "anho_fab": {0: None},
    }
    return cleaning.replace_values(
        read_table(spark, sf_dir, "vehicles"), replacements
    ).select("row_id", *replacements)


def customer_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each person's customer key from their identity document and compare it with the stored key."""
    persons = read_table(spark, sf_dir, "persons").withColumn(
        "documento", zero_pad("documento")
    )
    keyed_df = persons.withColumn(
        "cuc_built", composite_key("tipo_documento", "documento")
    )
    return keyed_df.selectExpr(
        "id_persona", "documento", "cuc_built", "cuc_built = cuc AS matches_stored"
    )


def parse_birth_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each person's birth date into a date and a period, flagging unparseable values."""
    persons = read_table(spark, sf_dir, "persons").withColumn(
        "birth_date", dates.parse_date("fec_nacimiento")
    )
    return persons.select(
        "id_persona",
        "fec_nacimiento",
        "birth_date",
        date_to_period("birth_date").alias("birth_period"),
        F.expr("fec_nacimiento IS NOT NULL AND birth_date IS NULL AS is_bad"),
    )


def parse_mixed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each person's sign-up timestamp from any of seven formats."""
    signup_ts = dates.parse_timestamp(F.trim("fec_alta"), dates.DAY_FIRST_FORMATS)
    return read_table(spark, sf_dir, "persons").select(
        "id_persona", "fec_alta", signup_ts.alias("alta_at")
    )


def month_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time between each person record's creation and last update, in 30-day and calendar months."""
    timestamp_cols = ("created_at", "updated_at")
    return read_table(spark, sf_dir, "persons").select(
        "id_persona",
        *timestamp_cols,
        dates.months_between_30_day(*timestamp_cols).alias("months_30day"),
        dates.calendar_months_between(*timestamp_cols).alias("months_calendar"),
    )

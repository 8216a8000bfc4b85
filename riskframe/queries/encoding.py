"""Categorical and free-text encoding queries. Fitted mappings are saved, then applied from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.operators import encoders, tokens
from riskframe.plans.schemas import FREE_TEXT_FIELDS, POLICY_CATEGORIES
from riskframe.sources.datasets import read_table
from riskframe.workspace import generate_folder_path, store


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode each policy row's customer, plate and location as consecutive integers in sorted order."""
    outputs = {f"{name}_code": name for name in ("cuc", "placa", "ubigeo")}
    policies = read_table(spark, sf_dir, "policies").select("row_id", *outputs.values())
    labels = store(
        encoders.fit_label_encoding(policies, outputs.values()),
        generate_folder_path(spark, "labels"),
    )
    return encoders.encode_labels(policies, labels, outputs, "row_id").select(
        "row_id", *outputs
    )


def ordinal_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add an integer code column for each of three ordinal policy columns, numbered in lexicographic order."""
    outputs = {
        f"{name}_num": name for name in ("segmento_interno", "nse_ubigeo", "cal_gral_0")
    }
    policies = read_table(spark, sf_dir, "policies").select("row_id", *outputs.values())
    labels = store(
        encoders.fit_label_encoding(policies, outputs.values()),
        generate_folder_path(spark, "ordinals"),
    )
    return encoders.encode_labels(
        policies,
        labels.withColumn("code", F.col("code").cast("int")),
        outputs,
        "row_id",
    )


def keep_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the six most frequent makes, models and colours, plus two named colours, and group the rest as "other"."""
    outputs = {name: name for name in ("marca_revisada", "modelo", "color1")}
    vehicles = read_table(spark, sf_dir, "vehicles").select("row_id", *outputs)
    top_values = encoders.fit_top_values(
        vehicles, outputs, include={"color1": ["VERDE", "GUINDA"]}
    )
    return encoders.apply_top_values(
        vehicles, store(top_values, generate_folder_path(spark, "kept-values")), outputs
    )


def top_values_or_other(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the six most frequent values of three policy columns, and group the rest, including nulls, as "other"."""
    outputs = {f"{name}2": name for name in ("giro", "canaldes", "estado_civil")}
    policies = read_table(spark, sf_dir, "policies").select("row_id", *outputs.values())
    top_values = encoders.fit_top_values(policies, outputs.values())
    return encoders.apply_top_values(
        policies, top_values, outputs, keep_nulls=False
    ).select("row_id", *outputs)


def rare_category_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the codes for eleven categorical policy columns, grouping rare values. Also save the encoded rows."""
    policies = read_table(spark, sf_dir, "policies", spread_by="row_id")
    categories = store(
        encoders.fit_category_encoding(policies, POLICY_CATEGORIES),
        generate_folder_path(spark, "categories"),
    )
    outputs = {f"{name}_code": name for name in POLICY_CATEGORIES}
    store(
        encoders.encode_categories(policies, categories, outputs, "row_id"),
        generate_folder_path(spark, "coded-policies"),
    )
    return categories


def encode_with_stored_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode policy rows after May 2017 or with a null period, using only the saved codes fitted on earlier rows."""
    folder = generate_folder_path(spark, "stored-codes")
    codes_path = storage.join(folder, "codes")
    columns_path = storage.join(folder, "columns.json")
    categorical_cols = ["giro", "canaldes", "entidad_princ_0", "tipcandes"]
    policies = read_table(spark, sf_dir, "policies").select(
        "row_id", "periodo", *categorical_cols
    )
    store(
        encoders.fit_category_encoding(
            policies.filter("periodo <= 201705"), categorical_cols
        ),
        codes_path,
    )
    storage.write_json(spark, columns_path, categorical_cols)

    outputs = {f"{name}_code": name for name in storage.read_json(spark, columns_path)}
    unseen_df = policies.filter("periodo > 201705 OR periodo IS NULL")
    encoded_df = encoders.encode_categories(
        unseen_df, spark.read.parquet(codes_path), outputs, "row_id"
    )
    return encoded_df.select("row_id", *outputs)


def _read_text_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "policies", spread_by="row_id").select(
        "row_id", *FREE_TEXT_FIELDS
    )


def text_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every token in the three free-text fields, and index those that occur in at least 1,000 rows."""
    return store(
        tokens.build_vocabulary(_read_text_fields(spark, sf_dir), FREE_TEXT_FIELDS),
        generate_folder_path(spark, "vocabulary"),
    )


def text_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vocabulary tokens and their counts for each policy row and free-text field."""
    token_counts_df = tokens.count_tokens(
        _read_text_fields(spark, sf_dir),
        text_vocabulary(spark, sf_dir),
        FREE_TEXT_FIELDS,
        "row_id",
    )
    return tokens.token_lists(token_counts_df, FREE_TEXT_FIELDS, keep="row_id")


def widen_token_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the policy table's free-text fields with one ``<field>__<token>`` count column per token."""
    vocabulary = text_vocabulary(spark, sf_dir)
    policies = read_table(spark, sf_dir, "policies", spread_by="row_id")
    return tokens.expand_token_counts(
        policies, tokens.token_columns(vocabulary, FREE_TEXT_FIELDS)
    )

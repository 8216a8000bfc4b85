"""Exact and approximate profiling queries for the input tables."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.expressions import array_literal, create_literal_df
from riskframe.operators import columns, profile, sketches
from riskframe.operators.joins import union_by_name
from riskframe.sources.datasets import read_table
from riskframe.workspace import generate_folder_path, store


def _read_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "policies", spread_by="row_id")


def _union_with_table_name(reports: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        [
            report.select(F.lit(name).alias("table_name"), "*")
            for name, report in reports.items()
        ]
    )


def table_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, column count and column names of each input table."""
    tables = (
        "policies",
        "vehicles",
        "persons",
        "renewals",
        "churn_scores",
        "bureau_months",
        "landing_lines",
    )
    return _union_with_table_name(
        {name: profile.table_shape(read_table(spark, sf_dir, name)) for name in tables}
    )


def describe_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the vehicle registry: column types, null and distinct counts, top values and summary statistics."""
    return profile.describe(read_table(spark, sf_dir, "vehicles").drop("row_id")).drop(
        "top_value", "top_count"
    )


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shape of the policy table and missing-value statistics for each column."""
    return profile.null_profile(read_table(spark, sf_dir, "policies"))


def distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact distinct count of each policy column."""
    return profile.distinct_profile(_read_policies(spark, sf_dir))


def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric policy column."""
    return profile.numeric_summary(_read_policies(spark, sf_dir).drop("row_id"))


def top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the six most frequent values and their counts for each string column in the policy table."""
    policies = _read_policies(spark, sf_dir)
    return profile.top_values(policies, columns.get_string_columns(policies))


def categorical_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct values of each string column in the policy table with cardinality below 200."""
    return profile.categorical_domains(_read_policies(spark, sf_dir))


def monthly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each numeric policy column by month to detect bad extracts and feature drift."""
    policies = _read_policies(spark, sf_dir)
    numeric_columns = columns.get_numeric_columns(
        policies, exclude=["row_id", "periodo"]
    )
    return profile.grouped_profile(policies, "periodo", numeric_columns)


def repeated_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate lookup keys, which would cause join fan-out."""
    join_keys = {
        "vehicles": ["placa", "motor"],
        "persons": ["cuc"],
        "renewals": ["placa"],
    }
    duplicates = {
        name: profile.value_counts(
            read_table(spark, sf_dir, name), join_keys[name], at_least=2
        )
        for name in join_keys
    }
    return _union_with_table_name(duplicates).withColumnRenamed(
        "cell_value", "key_value"
    )


def column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the role of each policy column, and write the numerical and categorical columns to separate tables."""
    policies = _read_policies(spark, sf_dir)
    roles = columns.infer_column_roles(
        policies,
        exclude=["row_id", "cuc", "placa", "nro_motor", "periodo"],
        ordinal=[
            "nse_interno",
            "nse_ubigeo",
            "segmento_interno",
            "grado_instruccion",
            "n_hijos",
        ],
    )
    for label, selected_roles in {
        "numerical": ["numerical"],
        "categorical": ["ordinal", "nominal"],
    }.items():
        store(
            columns.select_by_role(policies, roles, selected_roles, keep="row_id"),
            generate_folder_path(spark, f"{label}-columns"),
        )
    role = F.element_at(
        array_literal(list(roles.values()), "array<string>"), F.col("column_no")
    ).alias("column_role")
    return null_profile(spark, sf_dir).select(
        "column_name", "column_no", role, F.expr("n_rows - n_nulls AS n_values")
    )


def downcast_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the narrowest type for each numeric policy column, and write the table downcast to those types."""
    plan = columns.plan_downcast(read_table(spark, sf_dir, "policies"))
    store(
        columns.downcast(_read_policies(spark, sf_dir), plan),
        generate_folder_path(spark, "narrow-policies"),
    )
    schema = "column_name string, old_type string, new_type string, min_value double, max_value double"
    return create_literal_df(spark, map(astuple, plan), schema)


def approx_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate distinct count of each policy column."""
    return sketches.approx_distinct_profile(_read_policies(spark, sf_dir))


def approx_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quartiles of each numeric policy column, with a relative rank error of at most 0.001."""
    return sketches.approx_quartiles(_read_policies(spark, sf_dir).drop("row_id"))


def approx_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters (at least 1% of a string column), such as hot customer keys and placeholder plates."""
    return sketches.heavy_hitters(_read_policies(spark, sf_dir))

"""Clean and deduplicate policy terms from a stream of raw statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.plans.terms import (
    TERM_KEY,
    TermRules,
    clean_terms,
    rejection_reason,
    with_term_months,
)
from riskframe.sources.keyed_table import KeyedTable
from riskframe.streaming.upserts import RunningJob, start_upserts, writer

REJECTED_FOLDER = "rejected"
_SCHEMA = """
    row_id bigint, cuc string, placa string, periodo int,
    perini int, duracion int, mto_siniestro double, n_statements bigint
"""


def start_policy_intake(
    policies: DataFrame,
    folder: str,
    rules: TermRules = TermRules(),
    every: str | None = None,
) -> RunningJob:
    """Upsert each term's earliest valid statement and valid statement count. Write rejects to ``REJECTED_FOLDER``.

    Statements can arrive years late, so no watermark is set: the state store holds one small row per term.
    """
    terms_df = (
        clean_terms(policies, rules)
        .groupBy(*TERM_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            *[
                F.min_by(name, "row_id").alias(name)
                for name in ("perini", "duracion", "mto_siniestro")
            ],
            F.count("*").alias("n_statements"),
        )
    )
    job = start_upserts(
        terms_df,
        KeyedTable(policies.sparkSession, folder, _SCHEMA, TERM_KEY),
        every=every,
    )

    flagged_df = with_term_months(policies, rules).select(
        *policies.columns, rejection_reason(rules).alias("reason")
    )
    rejected_writer = writer(
        flagged_df.filter("reason IS NOT NULL"),
        storage.join(folder, f"{REJECTED_FOLDER}_checkpoint"),
        every,
    )
    rejected_query = rejected_writer.format("parquet").start(
        storage.join(folder, REJECTED_FOLDER)
    )
    return RunningJob(job.table, [*job.queries, rejected_query])

"""Maintain the current churn probability per license plate from a stream of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.missing import nan_to_null
from riskframe.operators.dedupe import last_per_key
from riskframe.sources.keyed_table import KeyedTable
from riskframe.streaming.upserts import RunningJob, start_upserts

_SCHEMA = "p_auto string, periodo int, prob double, n_scores bigint"


def start_churn_upsert(
    scores: DataFrame, folder: str, as_of: int, every: str | None = None
) -> RunningJob:
    """Upsert the maximum probability and score count for each license plate's latest month up to ``as_of``.

    The stored row is the only state per plate: each micro-batch is merged with it, and only the latest month is kept.
    """
    table = KeyedTable(
        scores.sparkSession, folder, _SCHEMA, ("p_auto",), bucket_by=("p_auto",)
    )

    def merge_scores(batch: DataFrame) -> DataFrame:
        combined_df = batch.unionByName(
            table.read(matching=batch.select("p_auto").distinct())
        )
        monthly_df = combined_df.groupBy("p_auto", "periodo").agg(
            F.max("prob").alias("prob"), F.sum("n_scores").alias("n_scores")
        )
        return last_per_key(monthly_df, "p_auto", "periodo")

    valid_df = scores.filter(F.col("p_auto").isNotNull() & (F.col("periodo") <= as_of))
    updates_df = valid_df.select(
        "p_auto",
        "periodo",
        nan_to_null("prob").alias("prob"),
        F.lit(1).alias("n_scores"),
    )
    return start_upserts(updates_df, table, merge_scores, every)

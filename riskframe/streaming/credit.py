"""Maintain column profiles and rolling debt from streamed credit reports that may be late, duplicated or corrected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.cells import cells, column_name
from riskframe.operators.dedupe import top_n_per_key
from riskframe.operators.windows import DEFAULT_MIN_PERIODS
from riskframe.plans.credit import (
    RECENT_MONTHS,
    deduplicate_reports,
    filter_valid_reports,
)
from riskframe.sources.keyed_table import KeyedTable
from riskframe.streaming.upserts import RunningJob, start_upserts

PROFILED_COLUMNS = ("saldo_sbs", "linea_tcmax", "ingreso", "num_ent_sbs")

_PROFILE_KEY = ("periodo", "column_name")
_PROFILE_SCHEMA = """
    periodo int, column_name string, n_reports bigint, n_nulls bigint,
    mean_value double, min_value double, max_value double
"""
_BALANCE_SCHEMA = """
    id_unico bigint, first_periodo int, last_periodo int, n_values int, saldo_mean double,
    frame array<struct<periodo: int, report_id: bigint, saldo_sbs: double>>
"""
_FRAME_FIELDS = ("periodo", "report_id", "saldo_sbs")


def start_column_profile(
    reports: DataFrame,
    folder: str,
    columns: Sequence[str] = PROFILED_COLUMNS,
    every: str | None = None,
) -> RunningJob:
    """Maintain counts, mean, min and max per month and column. Duplicates are ignored however late they arrive.

    Deduplication uses an aggregation because, unlike ``dropDuplicates``, it combines duplicates before the shuffle.
    In a stream, ``current_timestamp`` is the micro-batch timestamp, even on replay, so it identifies a report's batches.
    """
    table = KeyedTable(reports.sparkSession, folder, _PROFILE_SCHEMA, _PROFILE_KEY)
    deduplicated_df = (
        reports.withColumn("batch_time", F.current_timestamp())
        .groupBy("report_id", "periodo", *columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def merge_profiles(batch: DataFrame) -> DataFrame:
        updates_df = cells(batch.filter("is_new"), columns, by=["periodo"]).select(
            "periodo",
            column_name(columns),
            F.lit(1).alias("n_reports"),
            F.expr("int(number IS NULL) AS n_nulls"),
            *[
                F.col("number").alias(name)
                for name in ("mean_value", "min_value", "max_value")
            ],
            F.lit(True).alias("is_added"),
        )
        grouped = updates_df.unionByName(
            table.read(), allowMissingColumns=True
        ).groupBy(*_PROFILE_KEY)
        return grouped.agg(
            F.sum("n_reports").alias("n_reports"),
            F.sum("n_nulls").alias("n_nulls"),
            F.expr(
                "try_divide(sum(mean_value * (n_reports - n_nulls)), sum(n_reports - n_nulls)) AS mean_value"
            ),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.bool_or("is_added").alias("has_changed"),
        ).filter("has_changed")

    return start_upserts(deduplicated_df, table, merge_profiles, every)


def start_rolling_balance(
    reports: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain each customer's mean debt over the latest ``RECENT_MONTHS`` reported months.

    A month evicted from the window can never re-enter it, so the stored ``frame`` is the only state needed. Each
    micro-batch is merged with its customers' stored frames, deduplicated, and trimmed to the latest months.
    """
    table = KeyedTable(
        reports.sparkSession,
        folder,
        _BALANCE_SCHEMA,
        ("id_unico",),
        bucket_by=("id_unico",),
    )

    def merge_frames(batch: DataFrame) -> DataFrame:
        existing_df = table.read(
            matching=batch.select("id_unico").distinct()
        ).selectExpr("id_unico", "inline(frame)")
        monthly_df = deduplicate_reports(batch.unionByName(existing_df))
        latest_df = top_n_per_key(
            monthly_df, "id_unico", [F.desc("periodo")], RECENT_MONTHS, "place"
        )
        n_values = F.count("saldo_sbs")
        return latest_df.groupBy("id_unico").agg(
            F.min("periodo").alias("first_periodo"),
            F.max("periodo").alias("last_periodo"),
            n_values.cast("int").alias("n_values"),
            F.when(n_values >= DEFAULT_MIN_PERIODS, F.avg("saldo_sbs")).alias(
                "saldo_mean"
            ),
            F.sort_array(F.collect_list(F.struct(*_FRAME_FIELDS))).alias("frame"),
        )

    return start_upserts(
        filter_valid_reports(reports).select("id_unico", *_FRAME_FIELDS),
        table,
        merge_frames,
        every,
    )

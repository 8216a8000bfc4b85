"""A persisted claim history table, updated incrementally from policy extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.operators.dedupe import first_per_key
from riskframe.operators.windows import lag_column_names, with_lags
from riskframe.plans.claims import HISTORY_TERMS, with_claim_history
from riskframe.plans.terms import CAR_KEY, TERM_KEY, with_modelled_amount
from riskframe.sources.keyed_table import VERSION, KeyedTable

_INPUT_COLUMNS = ("row_id", *TERM_KEY, "nro_siniestros", "mto_siniestro")
_SCHEMA = """
    row_id bigint, cuc string, placa string, periodo int, nro_siniestros int, mto_siniestro double,
    past_row_ids array<bigint>, nro_renovaciones int, nro_siniestros_total bigint, mto_siniestro_total double,
    nro_siniestros_promedio double, mto_siniestro_promedio double, recencia int, change_kind string
"""


class HistoryStore:
    """One row per term with statistics over its previous terms, equivalent to a full recompute over all extracts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _SCHEMA, TERM_KEY, bucket_by=CAR_KEY)

    def merge(self, extract_df: DataFrame, extract_no: int) -> None:
        """Upsert raw policy rows, including late-arriving and restated terms. Extract numbers must increase.

        Only the cars in the extract are recomputed, and only changed terms are written. The merge is idempotent,
        even after an interrupted run. Reusing an extract number for different data raises ``ValueError``.
        """
        incoming_df = with_modelled_amount(extract_df).select(
            *_INPUT_COLUMNS, F.lit(True).alias("is_new")
        )
        if self._was_merged(incoming_df, extract_no):
            return
        existing_df = self._table.read(matching=incoming_df.select(*CAR_KEY).distinct())
        existing_df = existing_df.select(
            *_INPUT_COLUMNS,
            F.lit(False).alias("is_new"),
            F.col("past_row_ids").alias("stored_past"),
        )
        terms_df = first_per_key(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            TERM_KEY,
            ["row_id", "is_new"],
        )
        history_df = with_lags(
            with_claim_history(terms_df),
            "row_id",
            CAR_KEY,
            "periodo",
            HISTORY_TERMS,
            short=True,
        )
        history_df = history_df.withColumn(
            "past_row_ids", F.array(*lag_column_names("row_id", HISTORY_TERMS))
        )
        change_kind_sql = "CASE WHEN is_new THEN 'inserted' WHEN NOT past_row_ids <=> stored_past THEN 'updated' END"
        changed_df = history_df.withColumn(
            "change_kind", F.expr(change_kind_sql)
        ).filter("change_kind IS NOT NULL")
        self._table.upsert(changed_df, extract_no)

    def read(self) -> DataFrame:
        """Return all terms. ``change_kind`` marks each as inserted, updated or unchanged by the latest extract."""
        is_latest = F.col(VERSION) == F.lit(self._table.latest_version())
        change_kind = F.when(is_latest, F.col("change_kind")).otherwise("unchanged")
        return (
            self._table.with_versions()
            .withColumn("change_kind", change_kind)
            .drop(VERSION, "past_row_ids")
        )

    def _was_merged(self, extract_df: DataFrame, extract_no: int) -> bool:
        """Return whether the extract was already merged. Verify its row count and checksum if so, else record them."""
        n_rows, digest = extract_df.agg(
            F.count("*"), F.sum(F.xxhash64(*_INPUT_COLUMNS).cast("decimal(38, 0)"))
        ).first()
        spark = extract_df.sparkSession
        path = storage.join(self._table.folder, "extracts", f"{extract_no}.json")
        fingerprint = {"n_rows": n_rows, "digest": str(digest)}
        if not self._table.has_version(extract_no):
            storage.write_json(spark, path, fingerprint)
            return False
        if storage.read_json(spark, path) != fingerprint:
            raise ValueError(
                f"A different extract was already merged as number {extract_no}"
            )
        return True

"""Customer features for policy rows: ordinal encodings, demographics and credit trends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.functions.dates import age_in_year
from riskframe.functions.rowwise import row_null_count
from riskframe.functions.scales import ordinal_encode, encode_by_prefix
from riskframe.functions.text import extract_province_code
from riskframe.operators.cleaning import compute_snapshot_deltas
from riskframe.plans.schemas import (
    CREDIT_MEASURES,
    SNAPSHOT_OFFSETS,
    snapshot_column_names,
)

# The insurer's ordinal categories, each ordered from lowest to highest.
SOCIAL_BANDS = ("E", "D2", "D1", "C2", "C1", "B2", "B1", "A2", "A1", "A")
CREDIT_RATINGS = ("PER", "DUD", "DEF", "CPP", "OK")
SEXES = ("F", "M")
SEGMENTS = ("6.MASIVO", "5.ORO 3", "4.ORO 2", "3.ORO 1", "2.PLATINO 2", "1.PLATINO 1")
AREA_BANDS = ("E", "D", "C", "B", "A")

# Education levels by label prefix. Labels ending in the suffix, as in COMPLETA, rank one level higher.
EDUCATION_LEVELS = {"EDU": 0, "ILE": 0, "PRI": 0, "SEC": 2, "TEC": 4, "SUP": 6}
EDUCATION_SUFFIX = "ETA"

ORDINAL_LEVELS = {
    **dict.fromkeys(
        ["nse_interno", *snapshot_column_names("nse_interno")], SOCIAL_BANDS
    ),
    **dict.fromkeys(snapshot_column_names("cal_gral"), CREDIT_RATINGS),
    "sexo": SEXES,
    "segmento_interno": SEGMENTS,
    "nse_ubigeo": AREA_BANDS,
}
CREDIT_FEATURES = (
    "saldo_veh_sbs_null",
    *[
        f"{measure}_{suffix}"
        for measure in CREDIT_MEASURES
        for suffix in ("0", "d1", "d2", "d3")
    ],
)


def encode_ordinals(policies_df: DataFrame) -> DataFrame:
    """Ordinal-encode each column in ``ORDINAL_LEVELS``. Unknown values become null."""
    return policies_df.withColumns(
        {name: ordinal_encode(name, levels) for name, levels in ORDINAL_LEVELS.items()}
    )


def with_demographics(policies_df: DataFrame, year: int) -> DataFrame:
    """Encode the education level, and add the age reached in ``year`` and the home and employer province codes."""
    return policies_df.withColumns(
        {
            "grado_instruccion": encode_by_prefix(
                "grado_instruccion", EDUCATION_LEVELS, EDUCATION_SUFFIX
            ),
            "edad": age_in_year("fec_nacimiento", year),
            "dep_per": extract_province_code("ubigeo"),
            "dep_emp": extract_province_code("ubigeo_emp"),
        }
    )


def with_credit_features(policies_df: DataFrame) -> DataFrame:
    """Replace the credit snapshots with ``CREDIT_FEATURES``: current values and deltas against older snapshots.

    Null snapshots are treated as 0, so the number of null vehicle loan balances is recorded first.
    """
    with_null_count_df = policies_df.withColumn(
        "saldo_veh_sbs_null", row_null_count(snapshot_column_names("saldo_veh_sbs"))
    )
    return compute_snapshot_deltas(
        with_null_count_df, CREDIT_MEASURES, SNAPSHOT_OFFSETS
    )

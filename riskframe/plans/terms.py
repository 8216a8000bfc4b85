"""Build policy terms from raw policy records: one annual term per customer, plate and booking month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.missing import nan_to_null, sentinel_to_null
from riskframe.functions.numbers import parse_double
from riskframe.functions.periods import month_index, period_from_text
from riskframe.operators.cleaning import fill_missing, nullify_missing, nullify_nans
from riskframe.operators.columns import rename_columns
from riskframe.operators.dedupe import first_per_key
from riskframe.operators.joins import join_with_fallback_keys

CAR_KEY = ("cuc", "placa")
TERM_KEY = (*CAR_KEY, "periodo")
# Vehicle join keys in priority order, mapping policy columns to vehicle register columns.
VEHICLE_JOIN_KEYS = {"placa": "placa", "nro_motor": "motor"}


@dataclass(frozen=True)
class TermRules:
    """Rules for which policy records are valid terms and when a cancellation shortens a term."""

    min_premium: float = 200
    not_cancelled: str = "15-JUL-01"
    needs_both_cancellations: bool = True


def with_term_months(policies: DataFrame, rules: TermRules = TermRules()) -> DataFrame:
    """Add the start, end and both cancellation periods, plus ``duracion`` (months until cancellation, default 12)."""
    with_periods_df = policies.withColumns(
        {
            "perini": period_from_text("fecinicert"),
            "perfin": period_from_text("fecfincert"),
            "peranu_pol": period_from_text(
                sentinel_to_null("fecanul", rules.not_cancelled)
            ),
            "peranu_cert": period_from_text("fecanucert"),
        }
    )
    cancellation_period = F.least("peranu_pol", "peranu_cert")
    if rules.needs_both_cancellations:
        cancellation_period = F.when(
            F.expr("peranu_pol IS NOT NULL AND peranu_cert IS NOT NULL"),
            cancellation_period,
        )
    return with_periods_df.withColumn(
        "duracion",
        F.coalesce(month_index(cancellation_period) - month_index("perini"), F.lit(12)),
    )


def _is_annual() -> Column:
    return F.col("perfin") == F.col("perini") + 100


def _exceeds_min_premium(rules: TermRules) -> Column:
    return (F.col("prima_emitida") > rules.min_premium) & ~F.isnan("prima_emitida")


def rejection_reason(rules: TermRules = TermRules()) -> Column:
    """Return why a ``with_term_months`` row is rejected (bad_dates, not_annual or low_premium), or null if valid."""
    return (
        F.when(F.expr("perini IS NULL OR perfin IS NULL"), "bad_dates")
        .when(~_is_annual(), "not_annual")
        .when(~F.coalesce(_exceeds_min_premium(rules), F.lit(False)), "low_premium")
    )


def clean_terms(policies: DataFrame, rules: TermRules = TermRules()) -> DataFrame:
    """Filter policy records to annual terms above the minimum premium.

    The reserve is the modelled amount, so it is renamed to ``mto_siniestro`` and filled with 0 where missing. The
    amount paid to date is renamed to ``mto_siniestro_pagado``.
    """
    return with_modelled_amount(
        with_term_months(policies, rules).filter(
            _exceeds_min_premium(rules) & _is_annual()
        )
    )


def with_modelled_amount(policies: DataFrame) -> DataFrame:
    """Rename the two claim amount columns as described in ``clean_terms``, without filtering rows."""
    renamed_df = rename_columns(
        policies,
        {"mto_siniestro": "mto_siniestro_pagado", "mto_reserva": "mto_siniestro"},
    )
    return fill_missing(
        nullify_nans(renamed_df, "mto_siniestro_pagado"), {"mto_siniestro": 0.0}
    )


def deduplicate_terms(policies: DataFrame) -> DataFrame:
    """Deduplicate by term key, keeping the earliest record in the extract."""
    return first_per_key(policies, TERM_KEY, "row_id")


def with_vehicles(
    terms_df: DataFrame, vehicles: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join the vehicle register on plate, falling back to engine number only where the plate is null.

    If several register rows match, the earliest is used. Doors and seats are parsed as numbers, and ``auto_diff`` is
    the price when new minus the sum insured. Placeholder plates are detected from ``like``, as in ``lookup_join``.
    """
    register_df = rename_columns(vehicles, {"row_id": "vehicle_row_id"})
    register_df = register_df.withColumns(
        {name: parse_double(name) for name in ("puertas", "asientos")}
    )
    joined_df = join_with_fallback_keys(
        terms_df,
        register_df,
        VEHICLE_JOIN_KEYS,
        prefer="vehicle_row_id",
        spread_by="row_id",
        like=like,
    )
    return joined_df.withColumn(
        "auto_diff", nan_to_null("valor_auto_nuevo") - nan_to_null("sumaseg")
    )


def intake_outcomes(
    policies: DataFrame, vehicles: DataFrame, rules: TermRules = TermRules()
) -> DataFrame:
    """Return ``row_id``, ``periodo``, ``prima_emitida``, ``outcome`` and ``is_dropped`` for every raw policy row.

    For dropped rows, the outcome is a ``rejection_reason``, or ``repeated`` for duplicates. For retained rows, it
    is the vehicle match type: ``by_plate``, ``by_engine`` or ``no_vehicle``.
    """
    flagged_df = with_term_months(nullify_missing(policies), rules).withColumn(
        "reason", rejection_reason(rules)
    )
    terms_df = deduplicate_terms(flagged_df.filter("reason IS NULL")).select(
        "row_id", *VEHICLE_JOIN_KEYS
    )
    register_df = nullify_missing(
        vehicles.selectExpr("row_id AS vehicle_row_id", *VEHICLE_JOIN_KEYS.values())
    )
    joined_df = join_with_fallback_keys(
        terms_df,
        register_df,
        VEHICLE_JOIN_KEYS,
        prefer="vehicle_row_id",
        spread_by="row_id",
        like=flagged_df,
    )
    match_type_sql = "CASE matched_by WHEN 'placa' THEN 'by_plate' WHEN 'motor' THEN 'by_engine' ELSE 'no_vehicle' END"
    match_types_df = joined_df.selectExpr("row_id", f"{match_type_sql} AS found")
    return flagged_df.join(match_types_df, "row_id", "left").selectExpr(
        "row_id",
        "periodo",
        "prima_emitida",
        "coalesce(reason, found, 'repeated') AS outcome",
        "found IS NULL AS is_dropped",
    )

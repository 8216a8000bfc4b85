"""Claim targets and claim history features from each insured car's previous policy terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import flag
from riskframe.functions.rowwise import row_sum, row_non_null_count, steps_since_event
from riskframe.operators.windows import lag_column_names, with_lags
from riskframe.plans.terms import CAR_KEY

HISTORY_TERMS = 7
LARGE_CLAIM = 4000

_MEASURES = ("nro_siniestros", "mto_siniestro")
COUNT_LAGS = tuple(lag_column_names("nro_siniestros", HISTORY_TERMS))
AMOUNT_LAGS = tuple(lag_column_names("mto_siniestro", HISTORY_TERMS))
HISTORY_STATS = (
    "nro_renovaciones",
    "nro_siniestros_total",
    "mto_siniestro_total",
    "nro_siniestros_promedio",
    "mto_siniestro_promedio",
    "recencia",
)
HISTORY_COLUMNS = (*COUNT_LAGS, *AMOUNT_LAGS, "flag_renovacion", *HISTORY_STATS)
TARGETS = ("target1", "target2", "target3")


def with_targets(
    terms_df: DataFrame, large_claim_threshold: float = LARGE_CLAIM
) -> DataFrame:
    """Add ``target1`` (claim amount above the threshold), ``target2`` (any claim) and ``target3`` (claim amount)."""
    amount = F.col("mto_siniestro")
    return terms_df.withColumns(
        {
            "target1": flag(amount > large_claim_threshold),
            "target2": flag(F.col("nro_siniestros") > 0),
            "target3": amount,
        }
    )


def with_claim_history(terms_df: DataFrame, for_next_term: bool = False) -> DataFrame:
    """Add ``HISTORY_COLUMNS`` to a table with one row per term. Terms missing a customer or plate have no history.

    Both averages are per renewal, i.e. per earlier term with a non-null claim count. ``recencia`` is the number of
    terms since the last claim, or 0 if there is none or a more recent count is null. With ``for_next_term``,
    the history is computed as of each term's renewal, so it includes the current term.
    """
    # A car has at most one term per month, so its series is short however many rows its customer has.
    lagged_df = with_lags(
        terms_df,
        _MEASURES,
        CAR_KEY,
        "periodo",
        HISTORY_TERMS,
        for_next_row=for_next_term,
        short=True,
    )
    history_df = lagged_df.withColumns(
        {
            "flag_renovacion": flag(F.col(COUNT_LAGS[0]).isNotNull()),
            "nro_renovaciones": row_non_null_count(COUNT_LAGS),
            "nro_siniestros_total": row_sum(COUNT_LAGS),
            "mto_siniestro_total": row_sum(AMOUNT_LAGS),
            "recencia": steps_since_event(COUNT_LAGS),
        }
    )
    averages = {
        f"{name}_promedio": F.try_divide(f"{name}_total", "nro_renovaciones")
        for name in _MEASURES
    }
    return history_df.withColumns(averages)

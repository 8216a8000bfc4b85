"""DuckDB SQL reference queries for ``series``."""

from riskframe.queries.common_sql import (
    expand_template,
    is_valid_period,
    month_index,
    shift_period,
    null_if_nan,
)

DEDUPLICATED_REPORTS = "(SELECT DISTINCT ON (report_id) * FROM bureau_months)"
CUSTOMER_MONTH_REPORTS = f"""(SELECT * FROM bureau_months WHERE id_unico IS NOT NULL AND {is_valid_period("periodo")}
    QUALIFY row_number() OVER (PARTITION BY id_unico, periodo ORDER BY report_id DESC) = 1)"""


def _window_aggregate(
    agg_func: str, expr: str, partition_key: str, least: int = 3
) -> str:
    expr = null_if_nan(expr)
    return f"CASE WHEN {partition_key} IS NOT NULL AND count({expr}) OVER w >= {least} THEN {agg_func}({expr}) OVER w END"


def _window_clause(partition_key: str, tiebreaker: str, preceding: object) -> str:
    return f"WINDOW w AS (PARTITION BY {partition_key} ORDER BY periodo NULLS LAST, {tiebreaker} ROWS {preceding} PRECEDING)"


def _fill_nulls(expr: str) -> str:
    window_spec = "PARTITION BY id_unico ORDER BY periodo NULLS LAST, report_id"
    return f"""CASE WHEN id_unico IS NULL THEN {expr} ELSE coalesce(
        first_value({expr} IGNORE NULLS) OVER ({window_spec} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        last_value({expr} IGNORE NULLS) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)) END"""


ROLLING_SUM = f"""
SELECT row_id, {_window_aggregate("sum", "prima_emitida", "cuc")} AS prima_sum,
       {_window_aggregate("sum", "nro_siniestros", "cuc")}::BIGINT AS siniestros_sum
FROM policies {_window_clause("cuc", "row_id", 11)}
"""

ROLLING_MEAN = f"""
SELECT report_id, {_window_aggregate("avg", "saldo_sbs", "id_unico")} AS saldo_mean,
       {_window_aggregate("avg", "ingreso", "id_unico")} AS ingreso_mean
FROM {DEDUPLICATED_REPORTS} {_window_clause("id_unico", "report_id", 5)}
"""

EXPANDING_SUM = f"""
SELECT row_id, {_window_aggregate("sum", "prima_emitida", "cuc")} AS prima_total,
       {_window_aggregate("sum", "mto_reserva", "cuc")} AS reserva_total,
       {_window_aggregate("sum", "nro_siniestros", "cuc")}::BIGINT AS siniestros_total
FROM policies {_window_clause("cuc", "row_id", "UNBOUNDED")}
"""

EXPANDING_MEAN = f"""
SELECT row_id, {_window_aggregate("avg", "nro_siniestros", "tipcandes")} AS siniestros_mean,
       {_window_aggregate("avg", "mto_reserva", "tipcandes")} AS reserva_mean
FROM policies {_window_clause("tipcandes", "row_id", "UNBOUNDED")}
"""

TRAILING_MEAN = f"""
SELECT row_id, {_window_aggregate("avg", "prob", "p_auto", least=1)} AS prob_mean
FROM churn_scores {_window_clause("p_auto", "row_id", 2)}
"""

FILL_GAPS = f"""
SELECT report_id, id_unico, periodo, {_fill_nulls(null_if_nan("ingreso"))} AS ingreso,
       {_fill_nulls(null_if_nan("linea_tcmax"))} AS linea_tcmax, {_fill_nulls("cal_gral")} AS cal_gral
FROM {DEDUPLICATED_REPORTS}
"""

MISSED_MONTHS = f"""
SELECT id_unico, periodo, periodo // 100 AS period_year, periodo % 100 AS period_month, previous_periodo,
       {month_index("periodo")} - {month_index("previous_periodo")} - 1 AS n_missed
FROM (SELECT *, lag(periodo) OVER (PARTITION BY id_unico ORDER BY periodo) AS previous_periodo FROM {CUSTOMER_MONTH_REPORTS})
"""

CREDIT_TREND_FEATURES = f"""
WITH filled AS (
    SELECT id_unico, periodo, {_fill_nulls(null_if_nan("saldo_sbs"))} AS debt, {_fill_nulls(null_if_nan("ingreso"))} AS income,
           row_number() OVER (PARTITION BY id_unico ORDER BY periodo DESC) AS age
    FROM {CUSTOMER_MONTH_REPORTS})
SELECT id_unico, max(periodo) AS last_periodo, count(*)::INT AS n_months,
       ({month_index("max(periodo)")} - {month_index("min(periodo)")} + 1 - count(*))::INT AS n_missed,
       max(debt) FILTER (age = 1) AS saldo_last, max(income) FILTER (age = 1) AS ingreso_last,
       CASE WHEN count(debt) >= 3 THEN avg(debt) FILTER (age <= 6) END AS saldo_mean_6,
       CASE WHEN count(debt) >= 3 THEN avg(debt) END AS saldo_mean_all,
       saldo_last / nullif(ingreso_last, 0) AS debt_to_income
FROM filled GROUP BY id_unico
"""

_SNAPSHOT_JOINS = " ".join(
    f"LEFT JOIN debts d{lag_months} ON d{lag_months}.cuc = p.cuc "
    f"AND d{lag_months}.periodo = if({is_valid_period('p.periodo')}, {shift_period('p.periodo', -lag_months)}, NULL)"
    for lag_months in (0, 6, 12, 24)
)
CREDIT_SNAPSHOTS_FOR_TERMS = f"""
WITH debts AS (
    SELECT cuc, periodo, {null_if_nan("saldo_sbs")} AS debt FROM bureau_months JOIN persons ON id_unico = id_persona
    QUALIFY row_number() OVER (PARTITION BY cuc, periodo ORDER BY report_id DESC) = 1)
SELECT row_id, {expand_template("d@.debt AS saldo_@", (0, 6, 12, 24))},
       {expand_template("(d@.debt IS NULL)::INT", (0, 6, 12, 24), " + ")} AS n_null,
       coalesce(d6.debt, 0) - coalesce(d0.debt, 0) AS saldo_d1,
       coalesce(d12.debt, 0) - coalesce(d0.debt, 0) AS saldo_d2,
       coalesce(d24.debt, 0) - coalesce(d0.debt, 0) AS saldo_d3
FROM policies p {_SNAPSHOT_JOINS}
"""

"""Expected final results of the ``streams`` jobs, as DuckDB SQL batch queries over the full input."""

from riskframe.queries.common_sql import expand_template, null_if_nan
from riskframe.queries.policies_sql import clean_terms, deduplicate_terms
from riskframe.queries.series_sql import DEDUPLICATED_REPORTS, CUSTOMER_MONTH_REPORTS

_POLICIES_WITH_COUNTS = f"(SELECT *, count(*) OVER (PARTITION BY cuc, placa, periodo) AS n_statements FROM {clean_terms('policies')})"
STREAM_POLICY_INTAKE = f"""
SELECT row_id, cuc, placa, periodo, perini, duracion, amount AS mto_siniestro, n_statements
FROM {deduplicate_terms(_POLICIES_WITH_COUNTS)}
"""

STREAM_CHURN_UPSERT = f"""
SELECT p_auto, periodo, max({null_if_nan("prob")}) AS prob, count(*) AS n_scores
FROM churn_scores WHERE p_auto IS NOT NULL AND periodo <= 201811
GROUP BY p_auto, periodo QUALIFY periodo = max(periodo) OVER (PARTITION BY p_auto)
"""

_COLUMN_VALUES_TEMPLATE = f"SELECT periodo, '@' AS column_name, {null_if_nan('@::DOUBLE')} AS x FROM {DEDUPLICATED_REPORTS}"
STREAM_COLUMN_PROFILE = f"""
SELECT periodo, column_name, count(*) AS n_reports, count(*) - count(x) AS n_nulls, avg(x) AS mean_value,
       min(x) AS min_value, max(x) AS max_value
FROM ({expand_template(_COLUMN_VALUES_TEMPLATE, ["saldo_sbs", "linea_tcmax", "ingreso", "num_ent_sbs"], " UNION ALL ")}) GROUP BY ALL
"""

STREAM_ROLLING_BALANCE = f"""
SELECT id_unico, min(periodo) AS first_periodo, max(periodo) AS last_periodo, count(debt)::INT AS n_values,
       CASE WHEN count(debt) >= 3 THEN avg(debt) END AS saldo_mean
FROM (SELECT id_unico, periodo, {null_if_nan("saldo_sbs")} AS debt FROM {CUSTOMER_MONTH_REPORTS}
      QUALIFY row_number() OVER (PARTITION BY id_unico ORDER BY periodo DESC) <= 6)
GROUP BY id_unico
"""

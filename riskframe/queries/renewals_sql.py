"""DuckDB SQL reference queries for ``renewals``."""

from riskframe.queries.common_sql import is_valid_period, shift_period, null_if_nan
from riskframe.queries.policies_sql import (
    LAG_COLUMNS,
    clean_terms,
    deduplicate_terms,
    with_claim_history,
)


def cohort(policies_table: str) -> str:
    """Build the query that selects the term to score for each plate due for renewal."""
    return f"""
        WITH terms AS (FROM {with_claim_history(deduplicate_terms(clean_terms(policies_table)), moved_on=1)})
        SELECT placa, cuc, row_id, periodo, flag_renovacion, {LAG_COLUMNS}
        FROM terms SEMI JOIN ({RESOLVE_RENEWAL_CUSTOMERS}) USING (cuc, placa)
        WHERE periodo >= (SELECT {shift_period("max(perini)", -12)} FROM terms)
        QUALIFY row_number() OVER (PARTITION BY placa ORDER BY cuc, periodo) = 1"""


RESOLVE_RENEWAL_CUSTOMERS = "SELECT id_asegurado, cuc, placa FROM renewals JOIN persons ON id_asegurado = id_persona"

RENEWAL_COHORT = cohort("policies")

RENEWAL_BATCH_FOLDERS = f"""
SELECT id_asegurado, placa, periodo, CASE WHEN {is_valid_period("periodo")} THEN {shift_period("periodo", 2)} END AS due_periodo,
       'ren_' || ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
                  'noviembre', 'diciembre'][due_periodo % 100] || (due_periodo // 100) AS batch
FROM renewals
"""

LATEST_CHURN_SNAPSHOT = f"""
SELECT row_id, periodo, p_auto, {null_if_nan("prob")} AS prob, canal
FROM churn_scores WHERE periodo = (SELECT max(periodo) FROM churn_scores WHERE periodo BETWEEN 201806 AND 201811)
"""

CHURN_MAX_PER_PLATE = f"""
SELECT row_id, periodo, p_auto, if(p_auto IS NULL, {null_if_nan("prob")}, max({null_if_nan("prob")}) OVER plate) AS prob, canal
FROM churn_scores WINDOW plate AS (PARTITION BY periodo, p_auto) QUALIFY row_id = min(row_id) OVER plate
"""

RENEWAL_CHURN_WORKLIST = f"""
SELECT cuc, placa, periodo, churn_prob, max(churn_prob) OVER (PARTITION BY cuc) AS customer_churn_prob
FROM (SELECT cuc, placa, min(periodo) AS periodo FROM renewals JOIN persons ON id_asegurado = id_persona
      WHERE cuc || placa IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT p_auto, max(prob) AS churn_prob FROM ({LATEST_CHURN_SNAPSHOT}) GROUP BY 1) ON p_auto = placa
"""

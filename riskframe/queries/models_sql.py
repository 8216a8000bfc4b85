"""DuckDB SQL equivalents of the ``models`` results that do not depend on a fitted model."""

from riskframe.queries import policies_sql as steps
from riskframe.queries.common_sql import (
    CLEAN_POLICIES,
    CLEAN_VEHICLES,
    expand_template,
    shift_period,
)
from riskframe.queries.encoding_sql import (
    STORED_CODE_TEMPLATE,
    category_codes,
    token_ctes,
)
from riskframe.queries.renewals_sql import LATEST_CHURN_SNAPSHOT, cohort
from riskframe.queries.series_sql import CUSTOMER_MONTH_REPORTS

_TERMS_WITH_HISTORY = steps.with_claim_history(
    steps.deduplicate_terms(steps.clean_terms(CLEAN_POLICIES))
)
_ENCODED_COLUMNS = ["modelo", "dep_per", "tipcandes"]
_CODE_LOOKUP_TEMPLATE = "(SELECT code FROM codes WHERE column_name = '@' AND cell_value = coalesce(@, 'nan')) AS @_code"

BUILD_TRAINING_TABLE = f"""
WITH terms AS MATERIALIZED (FROM {steps.with_vehicles(_TERMS_WITH_HISTORY, CLEAN_VEHICLES)}),
features AS (SELECT row_id, {steps.ORDINAL_EXPRS}, {steps.DEMOGRAPHIC_EXPRS}, {steps.CREDIT_FEATURE_EXPRS} FROM terms),
codes AS ({category_codes("terms JOIN features USING (row_id)", _ENCODED_COLUMNS)}),
{token_ctes("terms")},
token_totals AS (SELECT row_id, sum(n) AS total FROM uses JOIN vocabulary USING (field_name, token) GROUP BY row_id)
SELECT row_id, cuc, placa, periodo, perini, duracion, target1, target2, target3, flag_renovacion, nro_siniestros_1,
       nro_renovaciones, recencia, mto_siniestro_promedio, f.nse_interno, f.grado_instruccion, edad, saldo_sbs_d1,
       saldo_veh_sbs_null, vehicle_row_id, puertas, auto_diff, {expand_template(_CODE_LOOKUP_TEMPLATE, _ENCODED_COLUMNS)},
       coalesce(total, 0)::INT AS n_tokens
FROM terms JOIN features f USING (row_id) LEFT JOIN token_totals USING (row_id)
"""

TRAINING_ROWS = f"""
SELECT row_id, target1, target2, target3, prob_f FROM {_TERMS_WITH_HISTORY}
QUALIFY perini BETWEEN 201401 AND {shift_period("max(perini) OVER ()", -18)}
"""

PLATES_TO_SCORE = f"""
SELECT placa, cuc, row_id, (SELECT max(prob) FROM ({LATEST_CHURN_SNAPSHOT}) WHERE p_auto = placa) AS churn_prob
FROM ({cohort(CLEAN_POLICIES)})
"""


def _enrich_terms(policies: str) -> str:
    terms = steps.with_vehicles(
        steps.deduplicate_terms(steps.clean_terms(policies)), CLEAN_VEHICLES
    )
    provinces = f"SELECT row_id, dep_per FROM (SELECT row_id, {steps.DEMOGRAPHIC_EXPRS} FROM {terms})"
    return f"FROM {terms} JOIN ({provinces}) USING (row_id)"


TERMS_WITH_STORED_CODES = f"""
WITH old_terms AS MATERIALIZED ({_enrich_terms(f"(FROM {CLEAN_POLICIES} WHERE loaded_at < '2018-06-01')")}),
all_terms AS MATERIALIZED ({_enrich_terms(CLEAN_POLICIES)}),
codes AS ({category_codes("old_terms", _ENCODED_COLUMNS)}),
old_tokens AS (WITH {token_ctes("old_terms")} FROM vocabulary),
token_totals AS (WITH {token_ctes("all_terms")}
                 SELECT row_id, sum(n) AS total FROM uses JOIN old_tokens USING (field_name, token) GROUP BY row_id)
SELECT placa, cuc, row_id, loaded_at >= '2018-06-01' AS is_new, {expand_template(STORED_CODE_TEMPLATE, _ENCODED_COLUMNS)},
       coalesce(total, 0)::INT AS n_tokens
FROM all_terms SEMI JOIN ({cohort(CLEAN_POLICIES)}) USING (row_id) LEFT JOIN token_totals USING (row_id)
"""

DOWNGRADE_EXAMPLES = f"""
SELECT c.id_unico, c.periodo, (n.cal_gral != 'OK')::INT AS downgraded
FROM {CUSTOMER_MONTH_REPORTS} c JOIN {CUSTOMER_MONTH_REPORTS} n ON n.id_unico = c.id_unico AND n.periodo = {shift_period("c.periodo", 1)}
WHERE c.cal_gral = 'OK' AND n.cal_gral IN ('OK', 'CPP', 'DEF', 'DUD', 'PER')
"""

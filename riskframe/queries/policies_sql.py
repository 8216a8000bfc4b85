"""DuckDB SQL equivalents of the ``policies`` queries. Each function builds the SQL for one step over any source."""

from riskframe.queries.common_sql import (
    CLEAN_POLICIES,
    CLEAN_VEHICLES,
    CREDIT_MEASURES,
    CREDIT_SNAPSHOTS,
    expand_template,
    month_index,
    shift_period,
    null_if_nan,
    to_double,
)

LAG_OFFSETS = range(1, 8)
LAG_COLUMNS = f"{expand_template('nro_siniestros_@', LAG_OFFSETS)}, {expand_template('mto_siniestro_@', LAG_OFFSETS)}"


def _parse_period(date_expr: str) -> str:
    months = "['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC']"
    return f"""CASE WHEN regexp_full_match({date_expr}[8:9], '[0-9][0-9]')
        THEN (200000 + TRY_CAST({date_expr}[8:9] AS INT) * 100 + list_position({months}, {date_expr}[4:6]))::INT END"""


def with_term_months(source: str) -> str:
    """Build SQL that adds the start, end, policy cancellation and certificate cancellation months."""
    return f"""(SELECT *, {_parse_period("fecinicert")} AS perini, {_parse_period("fecfincert")} AS perfin,
        {_parse_period("(nullif(fecanul, '15-JUL-01'))")} AS peranu_pol, {_parse_period("fecanucert")} AS peranu_cert
        FROM {source})"""


def clean_terms(source: str) -> str:
    """Build SQL that filters to annual terms with a premium above 200 and adds their duration."""
    return f"""(SELECT *, CASE WHEN peranu_pol + peranu_cert IS NULL THEN 12
        ELSE {month_index("least(peranu_pol, peranu_cert)")} - {month_index("perini")} END::INT AS duracion
        FROM {with_term_months(source)}
        WHERE {month_index("perfin")} - {month_index("perini")} = 12 AND {null_if_nan("prima_emitida")} > 200)"""


def deduplicate_terms(source: str) -> str:
    """Build SQL that keeps the first record per term by ``row_id`` and adds the modelled claim amount."""
    return f"""(SELECT *, coalesce({null_if_nan("mto_reserva")}, 0) AS amount FROM {source}
        QUALIFY row_number() OVER (PARTITION BY cuc, placa, periodo ORDER BY row_id) = 1)"""


def with_claim_history(terms: str, moved_on: int = 0) -> str:
    """Build SQL that adds lag features, targets and claim history statistics to each term."""
    lag_template = (
        "CASE WHEN cuc || placa IS NOT NULL THEN lag({}, @ - "
        + str(moved_on)
        + ") OVER car END AS {}_@"
    )
    recency_cases = [
        f"WHEN nro_siniestros_{k} >= 1 {expand_template('AND nro_siniestros_@ = 0', range(1, k), ' ')} THEN {k}"
        for k in LAG_OFFSETS
    ]
    return f"""(SELECT *, (nro_siniestros_1 IS NOT NULL)::INT AS flag_renovacion, (amount > 4000)::INT AS target1,
        coalesce(nro_siniestros > 0, false)::INT AS target2, amount AS target3,
        {expand_template("(nro_siniestros_@ IS NOT NULL)::INT", LAG_OFFSETS, " + ")} AS nro_renovaciones,
        {expand_template("coalesce(nro_siniestros_@, 0)::BIGINT", LAG_OFFSETS, " + ")} AS nro_siniestros_total,
        {expand_template("coalesce(mto_siniestro_@, 0)", LAG_OFFSETS, " + ")} AS mto_siniestro_total,
        nro_siniestros_total / nullif(nro_renovaciones, 0) AS nro_siniestros_promedio,
        mto_siniestro_total / nullif(nro_renovaciones, 0) AS mto_siniestro_promedio,
        CASE {" ".join(recency_cases)} ELSE 0 END AS recencia
        FROM (SELECT *, {expand_template(lag_template.format("nro_siniestros", "nro_siniestros"), LAG_OFFSETS)},
                     {expand_template(lag_template.format("amount", "mto_siniestro"), LAG_OFFSETS)}, {expand_template(lag_template.format("row_id", "past"), LAG_OFFSETS)}
              FROM {terms} WINDOW car AS (PARTITION BY cuc, placa ORDER BY periodo NULLS LAST)))"""


def with_vehicles(terms: str, vehicles: str) -> str:
    """Build SQL that left-joins vehicle registry attributes to each term."""
    return f"""(WITH register AS (FROM {vehicles}), matched AS (
            SELECT t.*, CASE WHEN t.placa IS NULL THEN by_engine.id ELSE by_plate.id END AS vehicle_row_id
            FROM {terms} t
            LEFT JOIN (SELECT placa, min(row_id) AS id FROM register GROUP BY 1) by_plate ON t.placa = by_plate.placa
            LEFT JOIN (SELECT motor, min(row_id) AS id FROM register GROUP BY 1) by_engine ON t.nro_motor = motor)
        SELECT m.*, CASE WHEN v.row_id IS NOT NULL THEN if(m.placa IS NULL, 'motor', 'placa') END AS matched_by,
               marca_revisada, modelo, clase, color1, anho_fab, {to_double("v.puertas")} AS puertas,
               {to_double("v.asientos")} AS asientos, {null_if_nan("valor_auto_nuevo")} - {null_if_nan("sumaseg")} AS auto_diff
        FROM matched m LEFT JOIN register v ON v.row_id = m.vehicle_row_id)"""


def _encode_ordinals(levels: str, *columns: str) -> str:
    return expand_template(
        f"(list_position(string_split('{levels}', ','), @) - 1)::INT AS @", columns
    )


def _province(code: str) -> str:
    return f"CASE WHEN {code} >= 100000 THEN ({code}::TEXT)[1:4] WHEN {code} >= 100 THEN '0' || ({code}::TEXT)[1:3] END"


def _zero_if_missing(expr: str) -> str:
    return f"coalesce({null_if_nan(expr)}, 0)"


def _null_count(columns: list[str]) -> str:
    return f"({len(columns)} - list_count([{expand_template(null_if_nan('@'), columns)}]))::INT"


def _snapshot_column_names(measure: str) -> list[str]:
    return [f"{measure}_{months_ago}" for months_ago in (0, 6, 12, 24)]


ORDINAL_EXPRS = f"""{_encode_ordinals("E,D2,D1,C2,C1,B2,B1,A2,A1,A", "nse_interno", *_snapshot_column_names("nse_interno"))},
    {_encode_ordinals("PER,DUD,DEF,CPP,OK", *_snapshot_column_names("cal_gral"))}, {_encode_ordinals("F,M", "sexo")},
    {_encode_ordinals("6.MASIVO,5.ORO 3,4.ORO 2,3.ORO 1,2.PLATINO 2,1.PLATINO 1", "segmento_interno")},
    {_encode_ordinals("E,D,C,B,A", "nse_ubigeo")}"""
DEMOGRAPHIC_EXPRS = f"""
    CASE grado_instruccion[1:3] WHEN 'EDU' THEN 0 WHEN 'ILE' THEN 0 WHEN 'PRI' THEN 0 WHEN 'SEC' THEN 2
         WHEN 'TEC' THEN 4 WHEN 'SUP' THEN 6 END + ends_with(grado_instruccion, 'ETA')::INT AS grado_instruccion,
    2018 - TRY_CAST(regexp_extract(fec_nacimiento, '[0-9]{{4}}$') AS INT) AS edad,
    {_province("ubigeo")} AS dep_per, {_province("ubigeo_emp")} AS dep_emp"""
_DELTAS_TEMPLATE = f"""{_zero_if_missing("@_0")} AS @_0, {_zero_if_missing("@_6")} - {_zero_if_missing("@_0")} AS @_d1,
    {_zero_if_missing("@_12")} - {_zero_if_missing("@_0")} AS @_d2, {_zero_if_missing("@_24")} - {_zero_if_missing("@_0")} AS @_d3"""
CREDIT_FEATURE_EXPRS = f"{_null_count(_snapshot_column_names('saldo_veh_sbs'))} AS saldo_veh_sbs_null, {expand_template(_DELTAS_TEMPLATE, CREDIT_MEASURES)}"

CLEAN_POLICY_TERMS = f"""
SELECT row_id, cuc, placa, periodo, perini, perfin, peranu_pol, peranu_cert, duracion,
       {null_if_nan("mto_siniestro")} AS mto_siniestro_pagado, {_zero_if_missing("mto_reserva")} AS mto_siniestro
FROM {clean_terms("policies")}
"""

ATTACH_VEHICLES = f"""
SELECT row_id, cuc, placa, periodo, vehicle_row_id, matched_by, marca_revisada, modelo, clase, color1, anho_fab,
       puertas, asientos, auto_diff
FROM {with_vehicles(deduplicate_terms("policies"), "vehicles")}
"""

POLICY_INTAKE_FUNNEL = f"""
WITH judged AS (
    SELECT *, CASE WHEN perini + perfin IS NULL THEN 'bad_dates'
                   WHEN {month_index("perfin")} - {month_index("perini")} != 12 THEN 'not_annual'
                   WHEN coalesce(prima_emitida, 0) <= 200 THEN 'low_premium' END AS reason
    FROM {with_term_months(CLEAN_POLICIES)}),
outcomes AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN reason
                   WHEN row_id > min(row_id) OVER (PARTITION BY reason, cuc, placa, periodo) THEN 'repeated'
                   WHEN placa IN (SELECT placa FROM {CLEAN_VEHICLES}) THEN 'by_plate'
                   WHEN placa IS NULL AND nro_motor IN (SELECT motor FROM {CLEAN_VEHICLES}) THEN 'by_engine'
                   ELSE 'no_vehicle' END AS outcome
    FROM judged)
SELECT periodo, outcome, count(*) AS n_rows, coalesce(sum(prima_emitida), 0) AS prima_total FROM outcomes GROUP BY ALL
"""

CLAIM_HISTORY_LAGS = f"""
SELECT row_id, {LAG_COLUMNS}, flag_renovacion, target1, target2, target3 FROM {with_claim_history(deduplicate_terms("policies"))}
"""

CLAIM_HISTORY_STATS = f"""
SELECT row_id, nro_renovaciones, nro_siniestros_total, mto_siniestro_total, nro_siniestros_promedio,
       mto_siniestro_promedio, recencia
FROM {with_claim_history(deduplicate_terms("policies"))}
"""

MERGE_CLAIM_HISTORY = f"""
SELECT n.row_id, n.nro_renovaciones, n.nro_siniestros_total, n.mto_siniestro_total, n.recencia,
       CASE WHEN o.row_id IS NULL THEN 'inserted'
            WHEN {expand_template("n.past_@ IS DISTINCT FROM o.past_@", LAG_OFFSETS, " OR ")} THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM {with_claim_history(deduplicate_terms("policies"))} n
LEFT JOIN {with_claim_history(deduplicate_terms("(FROM policies WHERE loaded_at < TIMESTAMP '2018-06-01')"))} o ON o.row_id = n.row_id
"""

ORDINAL_SCALES = f"SELECT row_id, {ORDINAL_EXPRS} FROM policies"

CUSTOMER_DEMOGRAPHICS = f"SELECT row_id, {DEMOGRAPHIC_EXPRS} FROM policies"

CREDIT_SNAPSHOT_DELTAS = f"SELECT row_id, {CREDIT_FEATURE_EXPRS} FROM policies"

_SNAPSHOT_LIST_TEMPLATE = (
    f"[{', '.join(map(null_if_nan, _snapshot_column_names('@')))}]"
)
_SUM_AND_MEAN_TEMPLATE = f"coalesce(list_sum({_SNAPSHOT_LIST_TEMPLATE}), 0) AS @_sum, list_avg({_SNAPSHOT_LIST_TEMPLATE}) AS @_mean"
ROW_WISE_SNAPSHOT_STATS = f"""
SELECT row_id, {_null_count(CREDIT_SNAPSHOTS)} AS n_null, 116 - n_null AS n_filled,
       {expand_template(_SUM_AND_MEAN_TEMPLATE, ["saldo_sbs", "saldo_veh_sbs", "ingreso"])}
FROM policies
"""

OUT_OF_TIME_SPLIT = f"""
SELECT row_id, perini, perini BETWEEN 201401 AND {shift_period("latest", -18)} AS in_train,
       later BETWEEN 1 AND 2 AS in_test1, later BETWEEN 3 AND 4 AS in_test2, later BETWEEN 5 AND 6 AS in_test3,
       later BETWEEN 1 AND 6 AS in_test_all, later >= 1 AS in_recent
FROM (SELECT *, {month_index("perini")} - {month_index("latest")} + 18 AS later
      FROM (SELECT row_id, perini, max(perini) OVER () AS latest FROM {clean_terms("policies")}))
"""

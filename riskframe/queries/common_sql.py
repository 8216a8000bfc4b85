"""Shared DuckDB SQL fragments, defined independently of the library's own constants."""

from __future__ import annotations

from collections.abc import Iterable

STANDARD_NULL_MARKERS = """'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A',
    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
ALL_NULL_MARKERS = f"{STANDARD_NULL_MARKERS}, '-', 'ND', 'nd', 'na', 'NO DETERMINADO', 'no determinado'"

CREDIT_MEASURES = """cal_ok cal_cpp cal_def cal_dud cal_per hip_ini au_ini cli_bancos cli_financieras cli_cmac cli_crac
    cli_edpymes num_ent_sbs num_tc_sbs num_vehic_sbs num_hipot_sbs num_pp_sbs num_micro_sbs num_pequena_sbs saldo_sbs
    saldo_tc_sbs saldo_veh_sbs saldo_hip_sbs saldo_pp_sbs saldo_micro_sbs saldo_pequena_sbs linea_tcmax ingreso
    ingreso_ruc_principal""".split()
CREDIT_SNAPSHOTS = [
    f"{measure}_{offset}" for measure in CREDIT_MEASURES for offset in (0, 6, 12, 24)
]
POLICY_CATEGORIES = """cono_agrup giro tipo_doc_emp tipo_empresa banco_princ_0 entidad_princ_0 estado_civil modular
    claseplanveh tipcandes canaldes""".split()
POLICY_STRING_COLUMNS = [
    *"cuc placa nro_motor fecinicert fecfincert fecanul fecanucert descrip revisdes combo_productos".split(),
    *"nse_interno sexo segmento_interno nse_ubigeo grado_instruccion fec_nacimiento".split(),
    *[
        f"{measure}_{offset}"
        for measure in ("nse_interno", "cal_gral")
        for offset in (0, 6, 12, 24)
    ],
    *POLICY_CATEGORIES,
]
POLICY_DOUBLE_COLUMNS = [
    *"prima_emitida mto_siniestro mto_reserva sumaseg prob_f".split(),
    *"prima_vig_cliente cant_certificados_vig num_productos num_riesgos n_hijos".split(),
    *CREDIT_SNAPSHOTS,
]
POLICY_NUMERIC_COLUMNS = [
    "periodo",
    "nro_siniestros",
    "ubigeo",
    "ubigeo_emp",
    *POLICY_DOUBLE_COLUMNS,
]
VEHICLE_STRING_COLUMNS = (
    "placa motor marca_revisada modelo clase color1 puertas asientos".split()
)
VEHICLE_DOUBLE_COLUMNS = "longitud ancho altura valor_auto_nuevo".split()


def expand_template(
    template: str, items: Iterable[object], separator: str = ", "
) -> str:
    """Render the template once per item, substituting the item for every ``@``, and join the results."""
    return separator.join(template.replace("@", str(item)) for item in items)


def null_if_nan(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({value}), NULL, {value})"


def null_if_marker(text: str, markers: str = ALL_NULL_MARKERS) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {text} NOT IN ({markers}) THEN {text} END"


def is_number(text: str) -> str:
    """Return SQL that checks whether a string is a decimal number."""
    return rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def to_double(text: str) -> str:
    """Return SQL that parses a string as a double, yielding null if invalid."""
    return f"CASE WHEN {is_number(text)} THEN TRY_CAST({text} AS DOUBLE) END"


def to_integer(text: str, data_type: str) -> str:
    """Return SQL that parses a string as the given integer type, yielding null if invalid or out of range."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS {data_type}) END"


def is_valid_period(period: str) -> str:
    """Return SQL that checks whether a period is a valid YYYYMM value."""
    return f"({period} BETWEEN 100000 AND 999999 AND {period} % 100 BETWEEN 1 AND 12)"


def month_index(period: str) -> str:
    """Return SQL that converts a period to a month index."""
    return f"({period} // 100 * 12 + {period} % 100 - 1)"


def shift_period(period: str, months: int) -> str:
    """Return SQL that shifts a valid period by the given number of months."""
    return f"(({month_index(period)} + {months}) // 12 * 100 + ({month_index(period)} + {months}) % 12 + 1)"


def pivot_top_values(counts_table: str, group_by: str = "column_name") -> str:
    """Return SQL that pivots the six most frequent values per group into labels, plus the top value and its count.

    ``counts_table`` must have the ``group_by`` columns, ``shown``, ``sort_key`` and ``n``.
    """
    labels_sql = expand_template(
        "coalesce(max(shown || ' (' || format('{:,}', n) || ')') FILTER (place = @), '') AS top_@",
        range(1, 7),
    )
    return f"""
        SELECT {group_by}, {labels_sql},
               max(shown) FILTER (place = 1) AS top_value, max(n) FILTER (shown IS NOT NULL) AS top_count
        FROM (SELECT *, row_number() OVER (PARTITION BY {group_by} ORDER BY shown IS NULL, n DESC, sort_key) AS place
              FROM {counts_table})
        GROUP BY {group_by}"""


CLEAN_POLICIES = f"""(SELECT * REPLACE ({expand_template(null_if_marker("@") + " AS @", POLICY_STRING_COLUMNS)},
    {expand_template(null_if_nan("@") + " AS @", POLICY_DOUBLE_COLUMNS)}) FROM policies)"""
CLEAN_VEHICLES = f"""(SELECT * REPLACE ({expand_template(null_if_marker("@") + " AS @", VEHICLE_STRING_COLUMNS)},
    {expand_template(null_if_nan("@") + " AS @", VEHICLE_DOUBLE_COLUMNS)}) FROM vehicles)"""

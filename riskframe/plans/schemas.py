"""Input schemas: the required columns of each table and their SQL types."""

from __future__ import annotations

from collections.abc import Mapping

# Offsets, in months before the term, of the snapshot columns x_0, x_6, x_12 and x_24.
SNAPSHOT_OFFSETS = (0, 6, 12, 24)

# Credit bureau measures provided as snapshots: debt shares per rating, initial loan amounts, lender types,
# product counts, balances, credit card limit and incomes.
CREDIT_MEASURES = (
    "cal_ok",
    "cal_cpp",
    "cal_def",
    "cal_dud",
    "cal_per",
    "hip_ini",
    "au_ini",
    "cli_bancos",
    "cli_financieras",
    "cli_cmac",
    "cli_crac",
    "cli_edpymes",
    "num_ent_sbs",
    "num_tc_sbs",
    "num_vehic_sbs",
    "num_hipot_sbs",
    "num_pp_sbs",
    "num_micro_sbs",
    "num_pequena_sbs",
    "saldo_sbs",
    "saldo_tc_sbs",
    "saldo_veh_sbs",
    "saldo_hip_sbs",
    "saldo_pp_sbs",
    "saldo_micro_sbs",
    "saldo_pequena_sbs",
    "linea_tcmax",
    "ingreso",
    "ingreso_ruc_principal",
)
POLICY_CATEGORIES = (
    "cono_agrup",
    "giro",
    "tipo_doc_emp",
    "tipo_empresa",
    "banco_princ_0",
    "entidad_princ_0",
    "estado_civil",
    "modular",
    "claseplanveh",
    "tipcandes",
    "canaldes",
)
CUSTOMER_TOTALS = (
    "prima_vig_cliente",
    "cant_certificados_vig",
    "num_productos",
    "num_riesgos",
    "n_hijos",
)
FREE_TEXT_FIELDS = ("descrip", "revisdes", "combo_productos")
VEHICLE_CATEGORIES = ("marca_revisada", "modelo", "clase", "color1")


def snapshot_column_names(*measures: str) -> list[str]:
    """Return the snapshot column names for the given measures."""
    return [
        f"{measure}_{offset}" for measure in measures for offset in SNAPSHOT_OFFSETS
    ]


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


POLICY_TERMS = {
    "row_id": "bigint",
    "cuc": "string",
    "placa": "string",
    "nro_motor": "string",
    "periodo": "int",
    "fecinicert": "string",
    "fecfincert": "string",
    "fecanul": "string",
    "fecanucert": "string",
    "prima_emitida": "double",
    "mto_siniestro": "double",
    "mto_reserva": "double",
    "nro_siniestros": "int",
    "sumaseg": "double",
}
POLICIES = {
    **POLICY_TERMS,
    "prob_f": "double",
    "nse_interno": "string",
    "sexo": "string",
    "segmento_interno": "string",
    "nse_ubigeo": "string",
    "grado_instruccion": "string",
    "fec_nacimiento": "string",
    "ubigeo": "int",
    "ubigeo_emp": "int",
    **dict.fromkeys(
        [
            *POLICY_CATEGORIES,
            *FREE_TEXT_FIELDS,
            *snapshot_column_names("nse_interno", "cal_gral"),
        ],
        "string",
    ),
    **dict.fromkeys(
        [*CUSTOMER_TOTALS, *snapshot_column_names(*CREDIT_MEASURES)], "double"
    ),
}
VEHICLE_DETAILS = {
    "placa": "string",
    "motor": "string",
    **dict.fromkeys(VEHICLE_CATEGORIES, "string"),
    "puertas": "string",
    "asientos": "string",
    "longitud": "double",
    "ancho": "double",
    "altura": "double",
    "valor_auto_nuevo": "double",
    "anho_fab": "int",
}
VEHICLES = {"row_id": "bigint", **VEHICLE_DETAILS}
PERSONS = {"id_persona": "bigint", "cuc": "string"}
RENEWALS = {"id_asegurado": "bigint", "placa": "string"}
CHURN_SCORES = {"periodo": "int", "p_auto": "string", "prob": "double"}
CREDIT_REPORTS = {
    "report_id": "bigint",
    "id_unico": "bigint",
    "periodo": "int",
    "entidad_princ": "string",
    "cal_gral": "string",
    "saldo_sbs": "double",
    "linea_tcmax": "double",
    "ingreso": "double",
    "num_ent_sbs": "int",
}

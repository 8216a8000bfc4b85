"""DuckDB SQL equivalents of the ``files`` queries, computed from the archived lines without writing any files."""

from riskframe.queries.common_sql import (
    STANDARD_NULL_MARKERS,
    VEHICLE_DOUBLE_COLUMNS,
    VEHICLE_STRING_COLUMNS,
    expand_template,
    is_number,
    null_if_marker,
    null_if_nan,
    to_double,
    to_integer,
    pivot_top_values,
)


def _to_latin1(expr: str) -> str:
    return rf"regexp_replace({expr}, '[^\x00-\xff]', '?', 'g')"


def _field_by_header(header: str) -> str:
    return f"fields[list_position(header, {header})]"


_QUOTE = "'\"'"
_FIELD_PATTERN = r"""'("(?:[^"]|"")*"[^,]*|[^,]*),'"""
_RECORD_CTES = f"""
    lines AS (
        SELECT file_path, line_text, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no,
               [if(regexp_full_match(f, '".*"'), replace(f[2:-2], {_QUOTE} || {_QUOTE}, {_QUOTE}), f)
                FOR f IN regexp_extract_all({_to_latin1("line_text")} || ',', {_FIELD_PATTERN}, 1)] AS fields
        FROM landing_lines
        WHERE regexp_matches(file_path, '[.]csv([.]gz)?$') AND NOT ends_with(file_path, '_summary.csv')),
    headers AS (SELECT file_path, regexp_extract(file_path, '^([^/]*)/', 1) AS folder, fields AS header
                FROM lines WHERE line_no = 1),
    records AS (SELECT * FROM lines JOIN headers USING (file_path) WHERE line_no > 1 AND line_text != ''),
    whole AS (SELECT * FROM records WHERE len(fields) <= len(header)),
    header_names AS (SELECT DISTINCT folder, unnest(header) AS column_name FROM headers)"""

FILE_INVENTORY = """
SELECT *, count(*) OVER (PARTITION BY folder, extension) AS n_same_extension
FROM (SELECT DISTINCT regexp_extract(file_path, '^([^/]*)/', 1) AS folder,
             file_path[strpos(file_path, '/') + 1:] AS relative_path,
             regexp_extract(file_path, '[.][^./]*$') AS extension
      FROM landing_lines)
"""

_REQUIRED_HEADERS = f"""[{expand_template("upper('@')", [*VEHICLE_STRING_COLUMNS, *VEHICLE_DOUBLE_COLUMNS, "anho_fab"])}]"""
CHECK_CSV_DELIVERIES = f"""
WITH {_RECORD_CTES},
counted AS (
    SELECT file_path, list_sort([c FOR c IN {_REQUIRED_HEADERS} IF NOT list_contains(h.header, c)]) AS missing_columns,
           list_sort(list_distinct([c FOR c IN h.header IF NOT list_contains({_REQUIRED_HEADERS}, c)])) AS extra_columns,
           count(fields) AS n_records, count(*) FILTER (len(fields) < len(h.header)) AS n_short,
           count(*) FILTER (len(fields) > len(h.header)) AS n_surplus
    FROM headers h LEFT JOIN records USING (file_path) WHERE h.folder = 'parque' GROUP BY file_path, h.header)
SELECT *, len(missing_columns) = 0 AND n_surplus = 0 AS accepted FROM counted
"""

_VEHICLE_FIELD_TEMPLATE = _field_by_header("upper('@')")
READ_CSV_TYPED = f"""
WITH {_RECORD_CTES}
SELECT file_path, {expand_template(null_if_marker(_VEHICLE_FIELD_TEMPLATE) + " AS @", VEHICLE_STRING_COLUMNS)},
       {expand_template(to_double(_VEHICLE_FIELD_TEMPLATE) + " AS @", VEHICLE_DOUBLE_COLUMNS)},
       {to_integer(_field_by_header("'ANHO_FAB'"), "INT")} AS anho_fab
FROM whole WHERE folder = 'parque'
"""

_PERSON_COLUMNS = {
    "id_persona": "ID_PERSONA",
    "cuc": "CUC",
    "tdoc_upper": "TDOC",
    "tdoc_lower": "tdoc",
    "documento": "DOCUMENTO",
    "dni": "dni",
    "ubigeo": "UBIGEO",
    "ingreso": "INGRESO",
    "ruc": "RUC",
}
_PERSON_FIELD_EXPRS = [
    f"{null_if_marker(_field_by_header(repr(header)), STANDARD_NULL_MARKERS)} AS {name}"
    for name, header in _PERSON_COLUMNS.items()
]
UNION_CSV_FOLDER = f"WITH {_RECORD_CTES} SELECT file_path, {', '.join(_PERSON_FIELD_EXPRS)} FROM whole WHERE folder = 'personas'"

_IDENTIFIER_HEADERS = """TDOC TIPO_DOCUMENTO TIPODOC DOCUMENTO DOC DOC_CONYUGE_FUENTE NRO_DOCUMENTO DOC_CONYUGE DNI PLACA
    PLACA_ANTERIOR ID_CORREDOR RUC""".split()
INFER_CSV_TYPES = f"""
WITH {_RECORD_CTES},
cells AS (SELECT folder, column_name, {null_if_marker(_field_by_header("column_name"))} AS x
          FROM header_names LEFT JOIN whole USING (folder))
SELECT folder, column_name, count(x) AS n_values, count(*) FILTER ({is_number("x")}) AS n_numbers,
       column_name IN ({expand_template("'@', lower('@')", _IDENTIFIER_HEADERS)}) AS pinned,
       CASE WHEN pinned OR n_numbers < n_values THEN 'string'
            WHEN n_values > 0 AND count({to_integer("x", "BIGINT")}) = n_values THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM cells GROUP BY folder, column_name
"""

READ_CSV_EITHER_EXTENSION = f"""
WITH {_RECORD_CTES},
requests AS (
    SELECT stem || unnest(['.csv', '.csv.gz']) AS requested_path, stem || unnest(['.csv.gz', '.csv']) AS other
    FROM (SELECT DISTINCT regexp_replace(file_path, '[.]csv([.]gz)?$', '') AS stem FROM headers)),
served AS (SELECT *, requested_path NOT IN (SELECT file_path FROM headers) AS fell_back FROM requests)
SELECT requested_path, file_path AS read_path, fell_back, len(header)::INT AS n_columns,
       (SELECT count(*) FROM records r WHERE r.file_path = h.file_path) AS n_rows
FROM served JOIN headers h ON file_path = if(fell_back, other, requested_path)
"""

PROFILE_CSV_FOLDER = f"""
WITH {_RECORD_CTES},
counts AS (
    SELECT column_name, {null_if_marker(_field_by_header("column_name"), STANDARD_NULL_MARKERS)} AS shown, shown AS sort_key,
           count(fields) AS n
    FROM header_names LEFT JOIN whole USING (folder) WHERE folder = 'parque' GROUP BY 1, 2),
sizes AS (
    SELECT column_name, sum(if(shown IS NULL, n, 0))::BIGINT AS n_nulls, n_nulls / nullif(sum(n), 0) AS null_share,
           sum(if(shown IS NULL, 0, n))::BIGINT AS n_values, count(shown) AS n_distinct
    FROM counts GROUP BY column_name)
SELECT * FROM sizes JOIN ({pivot_top_values("counts")}) USING (column_name)
"""

PROFILE_EACH_DELIVERY = f"""
WITH {_RECORD_CTES},
files AS (SELECT *, regexp_extract(file_path, '^([^/]+/[^/]+)/', 1) AS delivery FROM headers WHERE delivery != ''),
chosen AS (
    SELECT DISTINCT delivery, unnest(CASE folder WHEN 'parque' THEN ['PLACA', 'MOTOR', 'COLOR1']
                                     WHEN 'personas' THEN ['CUC', 'DOCUMENTO'] ELSE header END) AS column_name
    FROM files),
counts AS (
    SELECT delivery, column_name, {null_if_marker(_field_by_header("column_name"), STANDARD_NULL_MARKERS)} AS shown, shown AS sort_key,
           count(fields) AS n
    FROM chosen LEFT JOIN (SELECT delivery, whole.* FROM whole JOIN files USING (file_path)) USING (delivery)
    GROUP BY 1, 2, 3),
sizes AS (
    SELECT delivery, column_name, sum(n)::BIGINT AS n_rows, sum(if(shown IS NULL, n, 0))::BIGINT AS n_nulls,
           count(shown) AS n_distinct, n_rows - n_nulls AS n_values
    FROM counts GROUP BY 1, 2)
SELECT delivery, column_name, n_rows, n_nulls, n_distinct, {expand_template("top_@", range(1, 7))},
       {expand_template("if(delivery LIKE 'personas/%', NULL, @) AS @", ["n_values", "top_value", "top_count"])}
FROM sizes JOIN ({pivot_top_values("counts", "delivery, column_name")}) USING (delivery, column_name)
"""

_EXPORTED_TEXT_TEMPLATE = f"nullif({_to_latin1('@')}, '') AS @"
EXPORT_CSV_LATIN1 = f"""
SELECT row_id, {expand_template(_EXPORTED_TEXT_TEMPLATE, ["cuc", "placa"])}, periodo,
       {expand_template(null_if_nan("@") + " AS @", ["prima_emitida", "prob_f"])},
       {expand_template(_EXPORTED_TEXT_TEMPLATE, ["grado_instruccion", "descrip", "revisdes"])},
       {null_if_nan("ingreso_ruc_principal_24")} AS ingreso_ruc_principal_24, loaded_at
FROM policies
"""

_VEHICLE_DOUBLE_EXPRS = expand_template(
    null_if_nan("@") + " AS @", VEHICLE_DOUBLE_COLUMNS
)
VEHICLES_IN_BOTH_DIALECTS = f"""
SELECT 'semicolon' AS dialect, * REPLACE ({expand_template(_EXPORTED_TEXT_TEMPLATE, VEHICLE_STRING_COLUMNS)}, {_VEHICLE_DOUBLE_EXPRS}) FROM vehicles
UNION ALL
SELECT 'pipe', * REPLACE ({expand_template("nullif(@, '') AS @", VEHICLE_STRING_COLUMNS)}, {_VEHICLE_DOUBLE_EXPRS}) FROM vehicles
"""

EXPORT_SORTED_PANEL = """
SELECT row_id, row_number() OVER (ORDER BY cuc NULLS LAST, placa NULLS LAST, periodo NULLS LAST, row_id) AS sort_no,
       cuc, placa, periodo
FROM policies
"""

"""DuckDB reference SQL for the ``cleaning`` queries."""

from riskframe.queries.common_sql import (
    ALL_NULL_MARKERS,
    VEHICLE_STRING_COLUMNS,
    expand_template,
    null_if_marker,
)

NULL_MISSING_MARKERS = f"""
SELECT row_id, {expand_template(null_if_marker("@") + " AS @", VEHICLE_STRING_COLUMNS)},
       {expand_template(f"coalesce(@ IN ({ALL_NULL_MARKERS}), false)::INT", VEHICLE_STRING_COLUMNS, " + ")} AS n_nulled
FROM vehicles
"""

APPLY_PER_COLUMN = f"""
SELECT row_id, {expand_template("nullif(upper(replace(trim(@, ' '), 'ß', 'ss')), '') AS @", VEHICLE_STRING_COLUMNS)} FROM vehicles
"""

REPLACE_VALUES = """
SELECT row_id,
       CASE WHEN color1 = 'PLATEADO' THEN 'PLATA'
            WHEN color1 IN ('PLATA', 'PLOMO') THEN 'GRIS' ELSE color1 END AS color1,
       CASE WHEN clase IN ('PICK UP', 'CAMIONETA RURAL') THEN 'CAMIONETA' ELSE clase END AS clase,
       nullif(anho_fab, 0) AS anho_fab
FROM vehicles
"""

CUSTOMER_KEYS = """
SELECT id_persona, padded AS documento, tipo_documento || '-' || padded AS cuc_built,
       tipo_documento || '-' || padded = cuc AS matches_stored
FROM (SELECT *, CASE WHEN length(documento) >= 8 THEN documento
                     WHEN documento[1] IN ('+', '-') THEN documento[1] || lpad(documento[2:], 7, '0')
                     ELSE lpad(documento, 8, '0') END AS padded
      FROM persons)
"""

PARSE_BIRTH_DATES = """
SELECT id_persona, fec_nacimiento, birth_date, (year(birth_date) * 100 + month(birth_date))::INT AS birth_period,
       fec_nacimiento IS NOT NULL AND birth_date IS NULL AS is_bad
FROM (SELECT *, CASE WHEN regexp_full_match(fec_nacimiento, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      AND fec_nacimiento NOT LIKE '%/0000'
                     THEN try_strptime(fec_nacimiento, '%d/%m/%Y')::DATE END AS birth_date
      FROM persons)
"""

PARSE_MIXED_DATES = r"""
WITH trimmed AS (SELECT *, trim(fec_alta, ' ') AS t FROM persons),
iso AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\d{6}') THEN t[1:4] || '-' || t[5:6] || '-01'
                   WHEN regexp_full_match(t, '\d{8}') THEN t[1:4] || '-' || t[5:6] || '-' || t[7:8]
                   WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}( \d\d:\d\d:\d\d)?|\d\d-\d\d-\d{4}')
                        THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2] || t[11:]
                   WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN t END AS moment
    FROM trimmed)
SELECT id_persona, fec_alta,
       CASE WHEN moment[1:4] > '0000' AND moment[12:13] < '24' AND moment[18:19] < '60'
            THEN TRY_CAST(moment AS TIMESTAMP) END AS alta_at
FROM iso
"""

MONTH_DIFFERENCES = """
SELECT id_persona, created_at, updated_at,
       (abs(epoch_us(created_at) - epoch_us(updated_at)) // 86400000000 // 30)::INT AS months_30day,
       abs((year(created_at) - year(updated_at)) * 12 + month(created_at) - month(updated_at))::INT AS months_calendar
FROM persons
"""

"""DuckDB SQL reference queries for the exact results of ``profiles``."""

from riskframe.queries.common_sql import (
    POLICY_NUMERIC_COLUMNS,
    POLICY_STRING_COLUMNS,
    VEHICLE_DOUBLE_COLUMNS,
    VEHICLE_STRING_COLUMNS,
    expand_template,
    null_if_nan,
    pivot_top_values,
)

_UNION_ALL = " UNION ALL "
_COLUMN_METADATA = """(SELECT column_name, ordinal_position::INT AS column_no, data_type
    FROM information_schema.columns WHERE table_name = 'policies')"""
_UNPIVOTED_NUMBERS = f"""(SELECT periodo, unnest([{expand_template("'@'", POLICY_NUMERIC_COLUMNS)}]) AS column_name,
    unnest([{expand_template(null_if_nan("@::DOUBLE"), POLICY_NUMERIC_COLUMNS)}]) AS x FROM policies)"""
_UNPIVOTED_STRINGS = f"""(SELECT unnest([{expand_template("'@'", POLICY_STRING_COLUMNS)}]) AS column_name,
    unnest([{expand_template("@", POLICY_STRING_COLUMNS)}]) AS x FROM policies)"""
_COLUMN_COUNTS = f"""(SELECT column_name, column_no, data_type, coalesce(n, 0) AS n_values, coalesce(d, 0) AS n_distinct
    FROM {_COLUMN_METADATA} LEFT JOIN (
        SELECT column_name, count(x) AS n, count(DISTINCT x) AS d FROM {_UNPIVOTED_NUMBERS} GROUP BY 1 UNION ALL
        SELECT column_name, count(x), count(DISTINCT x) FROM {_UNPIVOTED_STRINGS} GROUP BY 1 UNION ALL
        {expand_template("SELECT '@', count(@), count(DISTINCT @) FROM policies", ["row_id", "loaded_at"], _UNION_ALL)}
    ) USING (column_name))"""
_SUMMARY_STATS_EXPRS = """avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""

_TABLE_SHAPE_TEMPLATE = """SELECT '@' AS table_name, (SELECT count(*) FROM @) AS n_rows, count(*)::INT AS n_columns,
    list(column_name ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns c WHERE c.table_name = '@'"""
TABLE_SHAPES = expand_template(
    _TABLE_SHAPE_TEMPLATE,
    "policies vehicles persons renewals churn_scores bureau_months landing_lines".split(),
    _UNION_ALL,
)

DESCRIBE_TABLE = f"""
WITH cells (column_name, dtype, shown, x) AS (
    {expand_template("SELECT '@', 'string', @, NULL::DOUBLE FROM vehicles", VEHICLE_STRING_COLUMNS, _UNION_ALL)} UNION ALL
    {expand_template(f"SELECT '@', 'double', ({null_if_nan('@')} + 0)::TEXT, {null_if_nan('@')} FROM vehicles", VEHICLE_DOUBLE_COLUMNS, _UNION_ALL)}
    UNION ALL SELECT 'anho_fab', 'int', anho_fab::TEXT, anho_fab FROM vehicles),
counts AS (SELECT column_name, shown, (x, shown) AS sort_key, count(*) AS n FROM cells GROUP BY column_name, shown, x),
described AS (
    SELECT column_name, dtype, count(*) AS n_rows, count(shown) AS n_values, count(DISTINCT shown) AS n_distinct,
           {_SUMMARY_STATS_EXPRS}
    FROM cells GROUP BY ALL)
SELECT column_name, dtype, if(dtype = 'string', 'Categoria', 'Numero') AS tipo, n_rows - n_values AS n_nulls,
       (n_rows - n_values) / n_rows AS null_share, n_values, n_distinct, {expand_template("top_@", range(1, 7))},
       mean_value, std_value, min_value, q1, q2, q3, max_value
FROM described JOIN ({pivot_top_values("counts")}) USING (column_name)
"""

NULL_PROFILE = f"""
SELECT column_name, column_no, (count(*) OVER ())::INT AS n_columns, n_rows, n_rows - n_values AS n_nulls,
       (n_rows - n_values) / nullif(n_rows, 0) AS null_share
FROM (SELECT *, (SELECT count(*) FROM policies) AS n_rows FROM {_COLUMN_COUNTS})
"""

DISTINCT_PROFILE = f"SELECT column_name, n_distinct FROM {_COLUMN_COUNTS}"

NUMERIC_SUMMARY = f"SELECT column_name, count(x) AS n_values, {_SUMMARY_STATS_EXPRS} FROM {_UNPIVOTED_NUMBERS} GROUP BY column_name"

TOP_VALUES = f"""
WITH counts AS (SELECT column_name, x AS shown, x AS sort_key, count(*) AS n FROM {_UNPIVOTED_STRINGS} GROUP BY ALL)
SELECT * EXCLUDE (top_value, top_count) FROM ({pivot_top_values("counts")})
"""

CATEGORICAL_DOMAINS = f"""
SELECT column_name, count(x)::INT AS n_distinct,
       coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), []) AS domain_values
FROM (SELECT DISTINCT * FROM {_UNPIVOTED_STRINGS}) GROUP BY column_name HAVING count(x) < 200
"""

MONTHLY_PROFILE = f"""
SELECT periodo, column_name, count(*) AS n_rows, count(*) - count(x) AS n_nulls, count(DISTINCT x) AS n_distinct,
       avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM {_UNPIVOTED_NUMBERS} WHERE column_name != 'periodo' GROUP BY ALL
"""

REPEATED_KEYS = """
SELECT *, count(*) AS n_rows
FROM (SELECT 'vehicles' AS table_name, 'placa' AS column_name, placa AS key_value FROM vehicles
      UNION ALL SELECT 'vehicles', 'motor', motor FROM vehicles
      UNION ALL SELECT 'persons', 'cuc', cuc FROM persons
      UNION ALL SELECT 'renewals', 'placa', placa FROM renewals)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

COLUMN_ROLES = f"""
SELECT column_name, column_no,
       CASE WHEN column_name IN ('row_id', 'cuc', 'placa', 'nro_motor', 'periodo') THEN 'excluded'
            WHEN data_type = 'VARCHAR' AND column_name IN
                 ('nse_interno', 'nse_ubigeo', 'segmento_interno', 'grado_instruccion', 'n_hijos') THEN 'ordinal'
            WHEN data_type = 'VARCHAR' THEN 'nominal'
            WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numerical' ELSE 'other' END AS column_role,
       n_values
FROM {_COLUMN_COUNTS}
"""

DOWNCAST_NUMERIC = f"""
SELECT column_name, replace(lower(data_type), 'integer', 'int') AS old_type,
       CASE WHEN low IS NULL THEN old_type
            WHEN old_type = 'double' THEN if(greatest(-low, high) < 3.4028234663852886e38, 'float', 'double')
            WHEN low > -128 AND high < 127 THEN 'tinyint'
            WHEN low > -32768 AND high < 32767 THEN 'smallint'
            WHEN low > -2147483648 AND high < 2147483647 THEN 'int' ELSE 'bigint' END AS new_type,
       low AS min_value, high AS max_value
FROM (SELECT column_name, min(x) AS low, max(x) AS high FROM {_UNPIVOTED_NUMBERS} GROUP BY 1
      UNION ALL SELECT 'row_id', min(row_id), max(row_id) FROM policies)
JOIN {_COLUMN_METADATA} USING (column_name)
"""

"""DuckDB reference SQL for the ``encoding`` queries."""

from riskframe.queries.common_sql import POLICY_CATEGORIES, expand_template

_TEXT_FIELDS = ("descrip", "revisdes", "combo_productos")
_DENSE_RANK_TEMPLATE = (
    "CASE WHEN @ IS NOT NULL THEN dense_rank() OVER (ORDER BY @ NULLS LAST) - 1 END"
)


def _top_values_subquery(table: str) -> str:
    return f"(SELECT @ FROM {table} WHERE @ IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 6)"


def category_codes(source: str, columns: list[str]) -> str:
    """Return SQL that maps each distinct value of the columns to its category and code."""
    counts_template = f"SELECT '@' AS column_name, coalesce(@, 'nan') AS cell_value, count(*) AS n_rows FROM {source} GROUP BY 2"
    return f"""SELECT *, (dense_rank() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
        FROM (SELECT *, if(n_rows >= 100, cell_value, 'otro') AS category
              FROM ({expand_template(counts_template, columns, " UNION ALL ")}))"""


def token_ctes(source: str) -> str:
    """Return SQL for the ``texts``, ``uses`` and ``vocabulary`` CTEs."""
    unpivot_sql = expand_template(
        f"SELECT row_id, '@' AS field_name, @ AS content FROM {source}",
        _TEXT_FIELDS,
        " UNION ALL ",
    )
    return rf"""texts AS ({unpivot_sql}),
        uses AS (SELECT row_id, field_name, token, count(*)::INT AS n
                 FROM (SELECT row_id, field_name, unnest(regexp_extract_all(
                          lower(regexp_replace(content, '[()-]', '', 'g')), '[\pL\pN_]{{2,}}')) AS token FROM texts)
                 GROUP BY ALL),
        vocabulary AS (SELECT field_name, token FROM uses GROUP BY ALL HAVING count(*) >= 1000)"""


LABEL_ENCODE = f"SELECT row_id, {expand_template(_DENSE_RANK_TEMPLATE + ' AS @_code', ['cuc', 'placa', 'ubigeo'])} FROM policies"

_ORDINAL_COLUMNS = ("segmento_interno", "nse_ubigeo", "cal_gral_0")
ORDINAL_ENCODE = f"SELECT row_id, {expand_template('@', _ORDINAL_COLUMNS)}, {expand_template(_DENSE_RANK_TEMPLATE + '::INT AS @_num', _ORDINAL_COLUMNS)} FROM policies"

_KEEP_TOP_TEMPLATE = f"if(@ IS NULL OR @ IN {_top_values_subquery('vehicles')} OR '@' = 'color1' AND @ IN ('VERDE', 'GUINDA'), @, 'OTRO') AS @"
KEEP_TOP_VALUES = f"SELECT row_id, {expand_template(_KEEP_TOP_TEMPLATE, ['marca_revisada', 'modelo', 'color1'])} FROM vehicles"

TOP_VALUES_OR_OTHER = f"""
SELECT row_id, {expand_template(f"if(@ IN {_top_values_subquery('policies')}, @, 'OTRO') AS @2", ["giro", "canaldes", "estado_civil"])}
FROM policies
"""

RARE_CATEGORY_CODES = category_codes("policies", POLICY_CATEGORIES)

_STORED_CODE_COLUMNS = ["giro", "canaldes", "entidad_princ_0", "tipcandes"]
STORED_CODE_TEMPLATE = """coalesce((SELECT code FROM codes WHERE column_name = '@' AND cell_value = coalesce(@, 'nan')),
    (SELECT max(code) FROM codes WHERE column_name = '@' AND category = 'otro')) AS @_code"""
ENCODE_WITH_STORED_CODES = f"""
WITH codes AS ({category_codes("(FROM policies WHERE periodo <= 201705)", _STORED_CODE_COLUMNS)})
SELECT row_id, {expand_template(STORED_CODE_TEMPLATE, _STORED_CODE_COLUMNS)} FROM policies WHERE coalesce(periodo > 201705, true)
"""

TEXT_VOCABULARY = f"""
WITH {token_ctes("policies")}
SELECT *, CASE WHEN n_rows >= 1000
               THEN row_number() OVER (PARTITION BY field_name, n_rows >= 1000 ORDER BY token) - 1
          END::INT AS vocabulary_no
FROM (SELECT field_name, token, count(*) AS n_rows, sum(n)::BIGINT AS n_uses FROM uses GROUP BY ALL)
"""

TEXT_TOKEN_COUNTS = f"""
WITH {token_ctes("policies")}
SELECT row_id, field_name, CASE WHEN content IS NOT NULL THEN coalesce(found, []) END AS tokens,
       CASE WHEN content IS NOT NULL THEN coalesce(counts, []) END AS token_counts
FROM texts LEFT JOIN (
    SELECT row_id, field_name, list(token ORDER BY token) AS found, list(n ORDER BY token) AS counts
    FROM uses JOIN vocabulary USING (field_name, token) GROUP BY ALL) USING (row_id, field_name)
"""

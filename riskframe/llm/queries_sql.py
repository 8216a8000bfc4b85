"""DuckDB SQL equivalents of the results in ``queries`` that do not depend on a fitted model."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
worded AS (
    SELECT doc_id, place, line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS passage
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, place,
           passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM worded),
covered AS (
    SELECT doc_id, place, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NOT TRUE), '') END AS text,
       count(removed) AS n_lines, count(*) FILTER (removed) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

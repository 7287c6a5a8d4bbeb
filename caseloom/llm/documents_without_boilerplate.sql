-- Boilerplate removal with exact counts throughout, restated for DuckDB to test the Spark code against.
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), compared AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines
), widespread AS (
    SELECT bare, true AS goes FROM compared WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT [source]) >= 10
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL), '') AS text,
        count(goes) AS n_removed_lines
    FROM compared LEFT JOIN widespread USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)

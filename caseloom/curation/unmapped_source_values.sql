-- uses: served_cells, allowed_codes
WITH examined AS (
    SELECT sheet, source_var, last(dest_var ORDER BY row_no) AS dest_var, list(source_value) AS mapped
    FROM clean_map_rules WHERE source_value IS NOT NULL GROUP BY ALL
)
SELECT sheet, source_var, value AS raw_value, dest_var, count(*) AS n_rows, min(received_at) AS first_received
FROM served_cells JOIN examined USING (sheet, source_var) LEFT JOIN allowed_codes ON column_name = dest_var
WHERE NOT list_contains(list_concat(mapped, allowed), value)
GROUP BY ALL

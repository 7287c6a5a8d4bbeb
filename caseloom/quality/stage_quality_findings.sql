-- uses: harmonize_ose, harmonize_rms, harmonize_pdx, harmonize_gct, harmonize_solid, allowed_codes, required_columns
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR, source_project AS stage FROM (FROM harmonize_ose UNION ALL FROM harmonize_rms))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
    UNION ALL
    FROM (SELECT COLUMNS(*)::VARCHAR, source_project AS stage FROM harmonize_pdx)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
    UNION ALL
    FROM (SELECT COLUMNS(*)::VARCHAR, source_project AS stage FROM (FROM harmonize_gct UNION ALL FROM harmonize_solid))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
)
SELECT stage, 'codebook' AS check_name, column_name, value AS bad_value, count(*) AS n_rows
FROM cells JOIN allowed_codes USING (column_name)
WHERE NOT list_contains(allowed, value)
    AND column_name NOT IN ('source_row', 'n_pathimg') AND NOT starts_with(column_name, 'age_')
GROUP BY ALL
UNION ALL
SELECT stage, 'required', column_name, value, count(*)
FROM cells JOIN required_columns USING (column_name)
WHERE value IS NULL
GROUP BY ALL

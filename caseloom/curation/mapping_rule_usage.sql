-- uses: served_cells
SELECT row_no AS rule_row, r.sheet, r.source_var, source_value, dest_value, coalesce(n, 0) AS n_matches,
    CASE WHEN row_no < max(row_no) OVER (PARTITION BY r.sheet, r.source_var, source_value) THEN 'overridden'
        WHEN n_matches = 0 THEN 'unused' ELSE 'used' END AS status
FROM clean_map_rules r
LEFT JOIN (SELECT sheet, source_var, value, count(*) AS n FROM served_cells GROUP BY ALL) c
    ON c.sheet = r.sheet AND c.source_var = r.source_var AND value IS NOT DISTINCT FROM source_value
WHERE r.sheet IN ('ose', 'trial', 'pooled', 'core')

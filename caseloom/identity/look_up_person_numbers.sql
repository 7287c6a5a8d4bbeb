WITH studies AS (
    SELECT 'ose' AS source_project, row_no AS source_row, record_id FROM clean_ose_clinical
    UNION ALL
    SELECT 'rms', row_no, record_id FROM clean_rms_clinical
)
SELECT source_project, source_row, record_id, list(upi ORDER BY row_no DESC)[1] AS upi, max(row_no) AS lookup_row,
    count(DISTINCT upi) AS n_values
FROM studies LEFT JOIN clean_core_patients USING (record_id)
GROUP BY ALL

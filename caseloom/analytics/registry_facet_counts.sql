-- uses: registry_cells
SELECT column_name, value AS facet_value, count(*) AS n_rows, count(DISTINCT record.system_patient_id) AS n_patients
FROM registry_cells
SEMI JOIN clean_data_dictionary ON variable_name = column_name AND target_table = 'registry' AND display_filter = 'Yes'
WHERE is_text
GROUP BY ALL

-- uses: registry_cells, allowed_codes
SELECT record.source_project, column_name, value AS bad_value, count(*) AS n_rows,
    count(DISTINCT record.system_patient_id) AS n_patients
FROM registry_cells JOIN allowed_codes USING (column_name)
WHERE is_text AND NOT list_contains(allowed, value)
GROUP BY ALL

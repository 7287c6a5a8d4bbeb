-- uses: registry_cells
SELECT record.source_project, column_name, count(*) AS n_rows, count(value) AS n_filled,
    count(*) FILTER (value NOT IN ('Unknown', 'Null', '')) AS n_informative,
    n_informative / n_rows AS informative_share,
    count(DISTINCT record.system_patient_id) FILTER (value NOT IN ('Unknown', 'Null', '')) AS n_patients_informative
FROM registry_cells
GROUP BY 1, 2

-- uses: registry_cells
SELECT system_patient_id, record_id, age_last_followup, n_rows,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (n_values > 1), '') AS differing_columns
FROM (
    SELECT record.system_patient_id, record.record_id, round(record.age_last_followup, 6) AS age_last_followup,
        column_name, count(*) AS n_rows, count(DISTINCT [value]) AS n_values
    FROM registry_cells
    WHERE column_name <> 'age_last_followup'
    GROUP BY ALL
)
WHERE n_rows > 1
GROUP BY ALL

-- uses: build_registry
SELECT check_name, project AS source_project, key_value, count(DISTINCT [system_patient_id]) AS n_ids,
    count(DISTINCT keys.source_project) AS n_sources, count(*) AS n_rows
FROM (
    SELECT 'record' AS check_name, NULL AS project, record_id AS key_value, * FROM build_registry
    UNION ALL SELECT 'source_key', NULL, source_project_patient_id, * FROM build_registry
    UNION ALL SELECT 'source_key_in_project', source_project, source_project_patient_id, * FROM build_registry
) keys
GROUP BY 1, 2, 3
HAVING n_ids > 1

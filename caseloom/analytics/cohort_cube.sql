-- uses: build_registry
SELECT lpad(bin(15 - grouping(source_project, dx_group, sex, last_vital_status)), 4, '0') AS grouped_by,
    source_project, dx_group, sex, last_vital_status, count(*) AS n_rows,
    count(DISTINCT system_patient_id) AS n_patients,
    count(DISTINCT system_patient_id) FILTER (pathimg = 'Yes') AS n_imaged_patients
FROM build_registry
GROUP BY CUBE (source_project, dx_group, sex, last_vital_status)
HAVING n_rows > 0

-- uses: winning_rules
WITH rules AS (SELECT * FROM winning_rules WHERE sheet = 'ose'),
clinical AS (SELECT *, coalesce(age_diagnosis_days, age_enrollment_days) AS base FROM clean_ose_clinical)
SELECT c.row_no AS source_row, c.record_id, c.system_patient_id AS source_project_patient_id,
    if(g.found, g.dest_value, c.gender) AS sex,
    if(r.found, r.dest_value, c.race) AS race,
    if(e.found, e.dest_value, c.ethnicity) AS ethnicity,
    round_even(base / 365 * 10, 0) / 10 + 0 AS age_diagnosis,
    round_even((base + survival_time_days) / 365 * 10, 0) / 10 + 0 AS age_last_followup,
    round_even((base + time_first_event_days) / 365 * 10, 0) / 10 + 0 AS age_first_event,
    if(f.found, f.dest_value, c.first_event) AS first_event_type,
    if(v.found, v.dest_value, c.vital_status) AS last_vital_status,
    if(m.found, m.dest_value, c.disease_at_diagnosis) AS metastasis_diagnosis,
    'ICD-O-3.1 (customized)' AS dx_vocab, 'Osteosarcoma' AS dx_group, '9180/3' AS dx_code,
    'Osteosarcoma, NOS' AS dx_name,
    if(starts_with(c.record_id, 'HOME_'), 'Yes', 'No') AS pathimg,
    if(starts_with(c.record_id, 'HOME_'), 1, 0)::BIGINT AS n_pathimg,
    'ose' AS source_project, 'reg_v20250115' AS data_version
FROM clinical c
LEFT JOIN rules g ON g.source_var = 'gender' AND g.source_value IS NOT DISTINCT FROM c.gender
LEFT JOIN rules r ON r.source_var = 'race' AND r.source_value IS NOT DISTINCT FROM c.race
LEFT JOIN rules e ON e.source_var = 'ethnicity' AND e.source_value IS NOT DISTINCT FROM c.ethnicity
LEFT JOIN rules f ON f.source_var = 'first_event' AND f.source_value IS NOT DISTINCT FROM c.first_event
LEFT JOIN rules v ON v.source_var = 'vital_status' AND v.source_value IS NOT DISTINCT FROM c.vital_status
LEFT JOIN rules m ON m.source_var = 'disease_at_diagnosis'
    AND m.source_value IS NOT DISTINCT FROM c.disease_at_diagnosis

-- uses: winning_rules
WITH events AS (
    SELECT record_id, trim(patient_usi, $blanks) AS usi, if(r.found, r.dest_value, event_type) AS recoded
    FROM clean_rms_events
    LEFT JOIN winning_rules r ON r.sheet = 'pooled' AND r.source_var = 'event_type'
        AND r.source_value IS NOT DISTINCT FROM event_type
),
collapsed AS (
    SELECT DISTINCT record_id, usi, if(count(*) OVER (PARTITION BY usi) > 1, 'Event, NOS', recoded) AS event
    FROM events
),
images AS (
    SELECT trim(owner_id, $blanks) AS usi, count(*) AS n FROM clean_path_images WHERE source_name = 'rms' GROUP BY 1
)
SELECT c.row_no AS source_row, c.record_id, c.patient_usi AS source_project_patient_id, sex, race, ethnicity,
    round_even(if(cohort = 'trial', age_at_enrollment_days, age_at_diagnosis) / 365 * 10, 0) / 10 + 0
        AS age_diagnosis,
    round_even(age_at_follow_up / 365 * 10, 0) / 10 + 0 AS age_last_followup,
    round_even(age_at_event / 365 * 10, 0) / 10 + 0 AS age_first_event,
    if(cohort = 'trial', if(t.found, t.dest_value, c.event_type), e.event) AS first_event_type,
    if(age_at_death IS NULL, 'Alive', 'Dead') AS last_vital_status,
    if(m.found, m.dest_value, c.metastasis_status) AS metastasis_diagnosis,
    'ICD-O-3.1 (customized)' AS dx_vocab, 'Rhabdomyosarcoma' AS dx_group,
    h.dest_value AS dx_code, h.dest_label AS dx_name,
    if(i.n > 0, 'Yes', 'No') AS pathimg, coalesce(i.n, 0) AS n_pathimg,
    'rms' AS source_project, 'reg_v20250115' AS data_version
FROM clean_rms_clinical c
LEFT JOIN winning_rules t ON t.sheet = cohort AND t.source_var = 'event_type'
    AND t.source_value IS NOT DISTINCT FROM c.event_type
LEFT JOIN winning_rules m ON m.sheet = cohort AND m.source_var = 'metastasis_status'
    AND m.source_value IS NOT DISTINCT FROM c.metastasis_status
LEFT JOIN clean_map_rules h ON h.sheet = 'rms_histology' AND h.source_value IS NOT DISTINCT FROM patient_histology
LEFT JOIN collapsed e ON e.record_id IS NOT DISTINCT FROM c.record_id AND e.usi IS NOT DISTINCT FROM c.patient_usi
LEFT JOIN images i ON i.usi = c.patient_usi
WHERE cohort IN ('trial', 'pooled')

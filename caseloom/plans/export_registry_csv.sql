-- uses: build_registry
SELECT coalesce(COLUMNS(['system_patient_id', 'record_id', 'source_project_patient_id', 'sex', 'race',
        'ethnicity']), 'NULL'),
    age_first_visit, age_last_followup, coalesce(last_vital_status, 'NULL') AS last_vital_status,
    age_first_event, coalesce(first_event_type, 'NULL') AS first_event_type, age_diagnosis,
    coalesce(COLUMNS(['dx_vocab', 'dx_group', 'dx_code', 'dx_name', 'metastasis_diagnosis', 'pathimg', 'n_pathimg',
        'source_project', 'data_version'])::VARCHAR, 'NULL'),
    upi
FROM build_registry

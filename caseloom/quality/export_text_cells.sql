-- Every text cell of the patient exports, with its row's arrival and, where there are cohorts, its cohort.
FROM (
    SELECT 'ose_clinical' AS input_name, NULL::VARCHAR AS part, received_at, record_id, system_patient_id, gender,
        race, ethnicity, first_event, vital_status, disease_at_diagnosis, data_source
    FROM clean_ose_clinical
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_name, part, received_at))))
UNION ALL FROM (
    SELECT 'rms_clinical' AS input_name, cohort AS part, received_at, cohort, record_id, patient_usi, sex, race,
        ethnicity, event_type, metastasis_status, patient_histology
    FROM clean_rms_clinical
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_name, part, received_at))))
UNION ALL FROM (
    SELECT 'pdx_patients' AS input_name, NULL AS part, * EXCLUDE (row_no, age_diagnosis_year) FROM clean_pdx_patients
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_name, part, received_at))))
UNION ALL FROM (
    SELECT 'gct_patients' AS input_name, NULL AS part, * EXCLUDE (row_no) FROM clean_gct_patients
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_name, part, received_at))))
UNION ALL FROM (
    SELECT 'solid_clinical' AS input_name, NULL AS part, * EXCLUDE (row_no) FROM clean_solid_clinical
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_name, part, received_at))))
UNION ALL FROM (
    SELECT 'core_patients' AS input_name, NULL AS part, * EXCLUDE (row_no, upi) FROM clean_core_patients
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (input_name, part, received_at))))

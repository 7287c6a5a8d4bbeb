SELECT row_no, record_id, system_patient_id,
    row_number() OVER (ORDER BY system_patient_id NULLS LAST, row_no) AS sort_position
FROM clean_core_patients

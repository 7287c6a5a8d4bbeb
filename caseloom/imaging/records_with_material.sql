SELECT row_no, record_id, system_patient_id, dx_group
FROM clean_core_patients
WHERE EXISTS (FROM clean_specimens WHERE kind = 'biospecimen' AND parent_id IS NOT DISTINCT FROM record_id)
    OR EXISTS (FROM clean_path_images WHERE source_name = 'core' AND owner_id IS NOT DISTINCT FROM record_id)

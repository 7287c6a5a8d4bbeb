-- uses: registry_cells, allowed_codes, required_columns, check_one_to_many_ids
WITH judged AS (
    SELECT row_id, any_value(record) AS r,
        bool_or(is_text AND NOT list_contains(allowed, value)) AS illegal,
        bool_or(value IS NULL AND column_name <> 'upi' AND column_name IN (FROM required_columns)) AS lacking
    FROM registry_cells LEFT JOIN allowed_codes USING (column_name)
    GROUP BY row_id
)
SELECT r.source_project, r.system_patient_id, r.record_id, r.age_last_followup,
    concat_ws(',',
        if(r.age_last_followup < greatest(r.age_diagnosis, r.age_first_event, r.age_first_visit), 'age_order', NULL),
        if(illegal, 'codebook', NULL),
        if(n_ids > 1, 'id_conflict', NULL),
        if(lacking, 'required', NULL)) AS reasons,
    reasons = '' AS is_valid
FROM judged LEFT JOIN check_one_to_many_ids ON check_name = 'record' AND key_value = r.record_id

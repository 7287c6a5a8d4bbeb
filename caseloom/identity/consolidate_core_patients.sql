SELECT system_patient_id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
    any_value(COLUMNS(['sex', 'race', 'ethnicity']) ORDER BY received_at DESC, row_no DESC),
    any_value(dx_group ORDER BY received_at DESC, row_no DESC) AS dx_group,
    any_value(last_vital_status ORDER BY received_at DESC, row_no DESC) AS last_vital_status,
    min(TRY_CAST(regexp_extract(trim(age_diagnosis, $blanks), $number) AS DOUBLE)) AS age_diagnosis,
    max(TRY_CAST(regexp_extract(trim(age_last_followup, $blanks), $number) AS DOUBLE)) AS age_last_followup,
    concat_ws(',',
        if(count(DISTINCT c.sex) > 1, 'sex', NULL),
        if(count(DISTINCT c.race) > 1, 'race', NULL),
        if(count(DISTINCT c.ethnicity) > 1, 'ethnicity', NULL),
        if(count(DISTINCT c.dx_group) > 1, 'dx_group', NULL),
        if(count(DISTINCT c.last_vital_status) > 1, 'last_vital_status', NULL)) AS conflicts
FROM clean_core_patients c
WHERE system_patient_id IS NOT NULL
GROUP BY system_patient_id

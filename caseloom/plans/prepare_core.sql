WITH flags AS (
    SELECT DISTINCT parent_id, availability_pathimg AS pathimg
    FROM clean_specimens WHERE kind = 'biospecimen' AND availability_pathimg IS NOT NULL
),
images AS (SELECT owner_id, count(*) AS n FROM clean_path_images WHERE source_name = 'core' GROUP BY 1)
SELECT row_no AS source_row, system_patient_id, record_id, record_id AS source_project_patient_id,
    sex, race, ethnicity,
    TRY_CAST(regexp_extract(trim(age_first_visit, $blanks), $number) AS DOUBLE) AS age_first_visit,
    TRY_CAST(regexp_extract(trim(age_last_followup, $blanks), $number) AS DOUBLE) AS age_last_followup,
    last_vital_status,
    TRY_CAST(regexp_extract(trim(age_first_event, $blanks), $number) AS DOUBLE) AS age_first_event,
    first_event_type,
    TRY_CAST(regexp_extract(trim(age_diagnosis, $blanks), $number) AS DOUBLE) AS age_diagnosis,
    NULL::VARCHAR AS dx_vocab, dx_group, dx_code, dx_name, metastasis_diagnosis,
    pathimg, if(pathimg IS NULL, NULL, n) AS n_pathimg,
    'core' AS source_project, string_split(source_file, '/')[-2] AS data_version, upi::DOUBLE AS upi
FROM clean_core_patients
LEFT JOIN flags ON parent_id IS NOT DISTINCT FROM record_id
LEFT JOIN images ON owner_id = record_id

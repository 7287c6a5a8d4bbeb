WITH groups AS (
    SELECT source_value, dest_value FROM clean_map_rules WHERE sheet = 'solid_histology'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY source_value)
)
SELECT row_no AS source_row, printf('REG_SOL%06d', row_number() OVER (ORDER BY row_no)) AS record_id,
    peds_id AS source_project_patient_id, sex,
    if(race = 'White or Caucasian', 'White', race) AS race,
    CASE ethnicity WHEN 'non-hispanic' THEN 'Not Hispanic or Latino' WHEN 'Hispanic' THEN 'Hispanic or Latino'
        WHEN 'Patient refused' THEN 'Unknown' ELSE ethnicity END AS ethnicity,
    NULL::DOUBLE AS age_last_followup,
    if(vital_status = 'Null', 'Unknown', vital_status) AS last_vital_status,
    TRY_CAST(regexp_extract(trim(age_primary_diagnosis, $blanks), $number) AS DOUBLE) AS age_diagnosis,
    dest_value AS dx_group,
    CASE stage_at_dx WHEN 'Localized' THEN 'No' WHEN 'Metastatic' THEN 'Yes' END AS metastasis_diagnosis,
    NULL::VARCHAR AS pathimg, NULL::BIGINT AS n_pathimg, 'solid' AS source_project, 'reg_v20250115' AS data_version
FROM clean_solid_clinical
LEFT JOIN groups ON source_value IS NOT DISTINCT FROM histology

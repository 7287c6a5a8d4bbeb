-- uses: dated_visits
WITH genders AS (
    SELECT source_value, dest_value FROM clean_map_rules WHERE sheet = 'gender'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY source_value)
),
combined AS (
    SELECT p.*, f.death,
        round_even(TRY_CAST(regexp_extract(trim(age_at_diagnosis_year, $blanks), $number) AS DOUBLE) * 10, 0) / 10
            + 0 AS age,
        round_even(date_diff('second', d.visit_time, f.visit_time) / 31556952 * 10, 0) / 10 + 0 AS gap
    FROM clean_gct_patients p
    LEFT JOIN dated_visits f ON f.kind = 'followup' AND f.patient_id IS NOT DISTINCT FROM p.patient_id
    LEFT JOIN dated_visits d ON d.kind = 'diagnosis' AND d.patient_id IS NOT DISTINCT FROM p.patient_id
)
SELECT row_no AS source_row, 'REG_GCT_' || patient_id AS record_id, patient_id AS source_project_patient_id,
    coalesce(dest_value, 'Unknown') AS sex, race, NULL::VARCHAR AS ethnicity,
    if(gap >= 0, age + gap, NULL) AS age_last_followup,
    CASE WHEN death IS NULL THEN 'Unknown' WHEN death = '0' THEN 'Dead' WHEN death = '1' THEN 'Alive' END
        AS last_vital_status,
    age AS age_diagnosis, 'Germ cell tumor' AS dx_group, NULL::VARCHAR AS metastasis_diagnosis,
    NULL::VARCHAR AS pathimg, NULL::BIGINT AS n_pathimg, 'gct' AS source_project, 'reg_v20250115' AS data_version
FROM combined
LEFT JOIN genders ON source_value IS NOT DISTINCT FROM gender

-- uses: stacked_stages, highest_core_id
WITH flag_rows AS (
    SELECT parent_id, availability_pathimg, min(row_no) AS flag_row
    FROM clean_specimens WHERE kind = 'biospecimen' GROUP BY ALL
),
seeding AS (
    SELECT count(system_patient_id) = 0 AS needed, if(needed, count(*), (FROM highest_core_id)) AS highest
    FROM stacked_stages WHERE source_rank = 0
),
seeded AS (
    SELECT s.* REPLACE (
        if(source_rank = 0 AND (SELECT needed FROM seeding),
            printf('REG_P%06d', row_number() OVER (ORDER BY source_rank, source_row, flag_row)),
            system_patient_id) AS system_patient_id)
    FROM stacked_stages s
    LEFT JOIN flag_rows ON parent_id IS NOT DISTINCT FROM record_id AND availability_pathimg = pathimg
),
issued AS (
    SELECT source_rank, source_project_patient_id,
        printf('REG_P%06d', (SELECT highest FROM seeding) + row_number() OVER (ORDER BY source_rank, min(source_row)))
            AS new_id
    FROM seeded
    WHERE system_patient_id IS NULL AND source_project_patient_id IS NOT NULL
    GROUP BY source_rank, source_project_patient_id
),
merged AS (
    SELECT DISTINCT s.* EXCLUDE (source_row) REPLACE (coalesce(system_patient_id, new_id) AS system_patient_id)
    FROM seeded s LEFT JOIN issued USING (source_rank, source_project_patient_id)
)
SELECT trim(COLUMNS(['system_patient_id', 'record_id', 'source_project_patient_id']), $blanks),
    trim(COLUMNS(['sex', 'race', 'ethnicity']), $blanks),
    age_first_visit, age_last_followup, trim(last_vital_status, $blanks) AS last_vital_status,
    age_first_event, trim(first_event_type, $blanks) AS first_event_type, age_diagnosis,
    trim(COLUMNS(['dx_vocab', 'dx_group', 'dx_code', 'dx_name', 'metastasis_diagnosis', 'pathimg']), $blanks),
    n_pathimg, source_project, trim(data_version, $blanks) AS data_version, upi
FROM merged

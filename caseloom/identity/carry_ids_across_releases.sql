WITH sightings AS (
    SELECT 1 AS source_rank, 'ose' AS source_project, system_patient_id AS key, row_no, received_at
    FROM clean_ose_clinical
    UNION ALL SELECT 2, 'rms', patient_usi, row_no, received_at FROM clean_rms_clinical
    UNION ALL SELECT 3, 'pdx', patient_id, row_no, received_at FROM clean_pdx_patients
    UNION ALL SELECT 4, 'gct', patient_id, row_no, received_at FROM clean_gct_patients
    UNION ALL SELECT 5, 'solid', peds_id, row_no, received_at FROM clean_solid_clinical
),
first_seen AS (
    SELECT *, if(received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00', 1, 2) AS first_release
    FROM sightings WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_rank, key ORDER BY first_release, row_no) = 1
)
SELECT source_project, key AS source_project_patient_id,
    printf('REG_P%06d', row_number() OVER (ORDER BY first_release, source_rank, row_no)) AS system_patient_id,
    first_release
FROM first_seen

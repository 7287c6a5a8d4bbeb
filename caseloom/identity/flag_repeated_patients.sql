SELECT row_no, peds_id, count(*) OVER (PARTITION BY peds_id) AS n_key_rows, n_key_rows > 1 AS is_repeated,
    nullif(min(row_no) OVER copies, row_no) AS copy_of
FROM clean_solid_clinical
WINDOW copies AS (
    PARTITION BY peds_id, sex, race, ethnicity, vital_status, age_primary_diagnosis, histology, stage_at_dx
)

-- uses: highest_core_id
WITH issued AS (
    SELECT record_id, (FROM highest_core_id) + row_number() OVER (ORDER BY min(row_no)) AS number
    FROM clean_core_patients WHERE system_patient_id IS NULL AND record_id IS NOT NULL GROUP BY record_id
),
numbered AS (
    SELECT row_no, record_id, system_patient_id AS old_id,
        if(count(system_patient_id) OVER () = 0, row_number() OVER (ORDER BY row_no), number) AS number
    FROM clean_core_patients LEFT JOIN issued USING (record_id)
)
SELECT row_no, record_id, coalesce(old_id, printf('REG_P%06d', number)) AS system_patient_id,
    old_id IS NULL AND number IS NOT NULL AS is_new
FROM numbered

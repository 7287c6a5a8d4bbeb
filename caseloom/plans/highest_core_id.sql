-- The highest number among the core's well-formed registry IDs, or 0.
SELECT coalesce(max(TRY_CAST(regexp_extract(trim(system_patient_id, $blanks), '^REG_P([0-9]{1,15})$', 1) AS BIGINT)), 0)
    AS highest
FROM clean_core_patients

WITH known AS (
    SELECT 'core' AS source, record_id AS key FROM clean_core_patients
    UNION SELECT 'rms', patient_usi FROM clean_rms_clinical
    UNION SELECT 'pdx', item_id FROM clean_specimens WHERE kind = 'sample'
)
SELECT source_name, owner_id, count(*) AS n_images,
    EXISTS (FROM known WHERE source = source_name AND key = trim(owner_id, $blanks)) AS known_if_stripped
FROM clean_path_images ANTI JOIN known ON source = source_name AND key = owner_id
WHERE source_name IN ('core', 'rms', 'pdx')
GROUP BY source_name, owner_id

-- uses: build_registry
WITH images AS (
    SELECT source_name, owner_id AS key, source_filename, scanned_at
    FROM clean_path_images WHERE source_name IN ('core', 'rms')
    UNION ALL
    SELECT source_name, p.parent_id, source_filename, scanned_at
    FROM clean_path_images
    JOIN clean_specimens s ON s.kind = 'sample' AND s.item_id = owner_id
    JOIN clean_specimens p ON p.kind = 'procedure' AND p.item_id = s.parent_id
    WHERE source_name = 'pdx'
)
SELECT source_project, system_patient_id, source_filename, min(scanned_at) AS first_scanned
FROM build_registry JOIN images ON source_name = source_project AND trim(key, $blanks) = source_project_patient_id
WHERE metastasis_diagnosis = 'Yes' AND pathimg = 'Yes' AND age_diagnosis >= 0 AND age_diagnosis < 15
    AND system_patient_id IS NOT NULL AND source_filename IS NOT NULL
GROUP BY ALL

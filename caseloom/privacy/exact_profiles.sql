-- uses: build_registry, registry_cells, allowed_codes
-- Each patient's exact profile, before any coarsening.
WITH certain AS (
    SELECT record.system_patient_id, column_name, any_value(c.value) AS value
    FROM registry_cells c LEFT JOIN allowed_codes USING (column_name)
    WHERE c.value IS NOT NULL AND (allowed IS NULL OR list_contains(allowed, c.value))
    GROUP BY ALL
    HAVING count(DISTINCT c.value) = 1
)
SELECT system_patient_id,
    any_value(value) FILTER (column_name = 'sex') AS sex,
    any_value(value) FILTER (column_name = 'race') AS race,
    any_value(value) FILTER (column_name = 'ethnicity') AS ethnicity,
    any_value(value) FILTER (column_name = 'dx_group') AS dx_group,
    (5 * floor(min(age_diagnosis) FILTER (age_diagnosis BETWEEN 0 AND 120) / 5))::INT AS age_band
FROM build_registry LEFT JOIN certain USING (system_patient_id)
WHERE system_patient_id IS NOT NULL
GROUP BY 1

-- uses: build_registry
WITH patients AS (
    SELECT dx_group, least(floor(min(age_diagnosis)), 25) AS year
    FROM build_registry WHERE system_patient_id IS NOT NULL AND age_diagnosis BETWEEN 0 AND 120
    GROUP BY dx_group, system_patient_id
)
SELECT dx_group, age_year, count(*) FILTER (year = age_year) AS n_patients,
    count(*) FILTER (year <= age_year) / count(*) AS cumulative_share
FROM (SELECT *, unnest(range(26))::INT AS age_year FROM patients)
GROUP BY ALL

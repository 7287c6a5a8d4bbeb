-- uses: build_registry
SELECT source_project, system_patient_id, earlier_column, count(*) AS n_rows,
    max(age - age_last_followup) AS max_years
FROM build_registry UNPIVOT (age FOR earlier_column IN (age_diagnosis, age_first_event, age_first_visit))
WHERE age_last_followup < age
GROUP BY ALL

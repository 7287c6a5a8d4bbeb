-- uses: build_registry
SELECT *, (row_number() OVER (stratum ORDER BY sha256('audit-1:' || system_patient_id)))::INT AS draw_no,
    count(*) OVER stratum AS n_members, n_members / least(n_members, 20) AS weight
FROM (SELECT DISTINCT source_project, dx_group, system_patient_id FROM build_registry)
WHERE system_patient_id IS NOT NULL
WINDOW stratum AS (PARTITION BY source_project, dx_group)
QUALIFY draw_no <= 20

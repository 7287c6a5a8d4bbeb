-- Each patient's latest dated follow-up, the status reported then, and their first report of death.
-- uses: dated_visits
SELECT patient_id, max(visit_time) AS last_followup_at,
    CASE WHEN bool_or(is_latest AND death = '0') THEN 'Dead' WHEN bool_or(is_latest AND death = '1') THEN 'Alive'
        ELSE 'Unknown' END AS last_vital_status,
    min(visit_time) FILTER (death = '0') AS first_death_at
FROM (
    SELECT *, visit_time = max(visit_time) OVER (PARTITION BY patient_id) AS is_latest
    FROM dated_visits WHERE kind = 'followup' AND patient_id IS NOT NULL AND visit_time IS NOT NULL
)
GROUP BY patient_id

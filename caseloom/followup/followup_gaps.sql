-- uses: dated_visits
WITH visits AS (
    SELECT *, visit_time::DATE AS day FROM dated_visits
    WHERE kind IN ('diagnosis', 'followup') AND patient_id IS NOT NULL AND visit_time IS NOT NULL
)
SELECT patient_id, day AS gap_start, lead(day) OVER (PARTITION BY patient_id ORDER BY day) AS gap_end,
    (coalesce(gap_end, DATE '2025-01-15') - day)::INT AS gap_days
FROM (SELECT DISTINCT patient_id, day FROM visits)
QUALIFY gap_days > 730 AND (
    gap_end IS NOT NULL OR patient_id NOT IN (SELECT patient_id FROM visits WHERE kind = 'followup' AND death = '0')
)

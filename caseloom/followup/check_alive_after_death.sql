-- uses: dated_visits
WITH followups AS (SELECT patient_id, death, visit_time::DATE AS day FROM dated_visits WHERE kind = 'followup')
SELECT patient_id, death_day, count(DISTINCT day) AS n_alive_days, max(day) AS last_alive_day
FROM followups
JOIN (SELECT patient_id, min(day) AS death_day FROM followups WHERE death = '0' GROUP BY 1) USING (patient_id)
WHERE death = '1' AND day > death_day
GROUP BY ALL

-- uses: dated_visits
SELECT visit_id, kind, patient_id, visit_date, visit_time,
    CASE WHEN visit_time IS NOT NULL THEN 'ok' WHEN visit_date IS NULL THEN 'missing' ELSE 'unreadable' END AS status
FROM dated_visits

-- uses: winning_rules
WITH events AS (
    SELECT DISTINCT trim(patient_usi, $blanks) AS usi, if(found, dest_value, event_type) AS type, event_age_days AS age
    FROM clean_rms_events
    LEFT JOIN winning_rules ON sheet = 'pooled' AND source_var = 'event_type'
        AND source_value IS NOT DISTINCT FROM event_type
    WHERE patient_usi IS NOT NULL
)
SELECT usi AS patient_usi, count(*) AS n_events,
    if(count(DISTINCT type) FILTER (is_first) > 1, 'Event, NOS', max(type) FILTER (is_first)) AS first_event_type,
    round_even(min(age) / 365 * 10, 0) / 10 + 0 AS age_first_event
FROM (SELECT *, age IS NOT DISTINCT FROM min(age) OVER (PARTITION BY usi) AS is_first FROM events)
GROUP BY usi

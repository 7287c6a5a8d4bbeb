-- uses: harmonize_ose
WITH patients AS (
    SELECT metastasis_diagnosis, first_event_type, round((age_first_event - age_diagnosis) * 10)::INT AS tenths
    FROM harmonize_ose
    SEMI JOIN clean_map_rules ON sheet = 'codebook' AND dest_var = 'first_event_type' AND dest_value = first_event_type
    WHERE source_project_patient_id IS NOT NULL AND metastasis_diagnosis IN ('Yes', 'No')
        AND 0 <= age_diagnosis AND age_diagnosis <= age_first_event AND age_first_event <= 120
    QUALIFY row_number() OVER (PARTITION BY source_project_patient_id ORDER BY tenths, source_row) = 1
),
times AS (
    SELECT metastasis_diagnosis, tenths, count(*) FILTER (first_event_type <> 'Event-free') AS events,
        sum(count(*)) OVER (PARTITION BY metastasis_diagnosis ORDER BY tenths DESC) AS at_risk
    FROM patients GROUP BY 1, 2
),
steps AS (
    SELECT *, coalesce(product(1 - events / at_risk) OVER earlier, 1) / at_risk AS step
    FROM times
    WINDOW earlier AS (PARTITION BY metastasis_diagnosis ORDER BY tenths
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT metastasis_diagnosis, first_event_type, horizon_years,
    count(*) FILTER (tenths <= horizon_years * 10) AS n_events,
    coalesce(sum(step) FILTER (tenths <= horizon_years * 10), 0) AS incidence
FROM (SELECT *, unnest([1, 3, 5, 10]) AS horizon_years FROM patients WHERE first_event_type <> 'Event-free')
JOIN steps USING (metastasis_diagnosis, tenths)
GROUP BY ALL

-- uses: build_registry
WITH patients AS (
    SELECT dx_group, round_even((age_last_followup - age_diagnosis) * 10, 0)::INT AS tenths,
        last_vital_status = 'Dead' AS died
    FROM build_registry
    WHERE system_patient_id IS NOT NULL AND last_vital_status IN ('Alive', 'Dead')
        AND 0 <= age_diagnosis AND age_diagnosis <= age_last_followup AND age_last_followup <= 120
    QUALIFY row_number() OVER (PARTITION BY dx_group, system_patient_id ORDER BY tenths DESC, died DESC) = 1
),
times AS (
    SELECT dx_group, tenths, (sum(count(*)) OVER (PARTITION BY dx_group ORDER BY tenths DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (died) AS n_deaths, count(*) FILTER (NOT died) AS n_censored
    FROM patients GROUP BY dx_group, tenths
)
SELECT *, product(1 - n_deaths / n_at_risk) OVER (PARTITION BY dx_group ORDER BY tenths) AS survival FROM times

-- uses: dated_visits, latest_vital_status
WITH patients AS (
    SELECT patient_id,
        round_even(TRY_CAST(regexp_extract(trim(age_at_diagnosis_year, $blanks), $number) AS DOUBLE) * 10, 0) / 10
            + 0 AS age_diagnosis
    FROM clean_gct_patients WHERE patient_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY patient_id)
),
visits AS (
    SELECT patient_id, min(visit_time) FILTER (kind = 'diagnosis') AS diagnosed_at,
        count(DISTINCT visit_time) FILTER (kind = 'followup') AS n
    FROM dated_visits GROUP BY 1
)
SELECT patient_id, age_diagnosis, diagnosed_at, last_followup_at, coalesce(n, 0) AS n_followups,
    coalesce(last_vital_status, 'Unknown') AS last_vital_status,
    if(gap >= 0, age_diagnosis + gap, NULL) AS age_last_followup
FROM (
    SELECT *, round_even(date_diff('second', diagnosed_at, last_followup_at) / 31556952 * 10, 0) / 10 AS gap
    FROM patients LEFT JOIN visits USING (patient_id) LEFT JOIN latest_vital_status USING (patient_id)
)

WITH marked AS (
    SELECT *, [sex, race, last_vital_status, age_last_followup, dx_group] AS state,
        row_number() OVER arrival AS place, count(*) OVER (PARTITION BY record_id) AS n,
        state IS DISTINCT FROM lag(state) OVER arrival AS starts
    FROM clean_core_patients WHERE record_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY record_id ORDER BY received_at, row_no)
)
SELECT record_id, row_number() OVER versions AS version_no, sex, race, last_vital_status, age_last_followup, dx_group,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
    coalesce(lead(place) OVER versions, n + 1) - place AS n_rows
FROM marked
WHERE starts
WINDOW versions AS (PARTITION BY record_id ORDER BY place)

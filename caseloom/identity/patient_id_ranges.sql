WITH numbers AS (
    SELECT TRY_CAST(regexp_extract(trim(system_patient_id, $blanks), '^REG_P([0-9]{1,15})$', 1) AS BIGINT) AS number
    FROM clean_core_patients WHERE number IS NOT NULL
),
runs AS (
    SELECT min(number) AS first_number, max(number) AS last_number, count(*) AS n_rows
    FROM (SELECT number, number - dense_rank() OVER (ORDER BY number) AS run FROM numbers)
    GROUP BY run
)
SELECT *, first_number - lag(last_number) OVER (ORDER BY first_number) - 1 AS unused_before,
    last_number = max(last_number) OVER () AS is_highest
FROM runs

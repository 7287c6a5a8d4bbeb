-- uses: build_registry, allowed_codes
WITH records AS (
    SELECT DISTINCT system_patient_id, [sex, race, ethnicity, dx_group] AS codes,
        floor(if(age_diagnosis BETWEEN 0 AND 120, age_diagnosis, NULL))::BIGINT AS age_year
    FROM build_registry
),
cells AS (
    SELECT *, unnest(['sex', 'race', 'ethnicity', 'dx_group']) AS column_name, unnest(codes) AS sent,
        unnest([1, 2, 3, 4]) AS place
    FROM records
),
respelled AS (
    SELECT *, list_min([code FOR code IN allowed IF lower(trim(code, $blanks)) = lower(trim(sent, $blanks))]) AS legal,
        if(list_contains(allowed, sent), sent, coalesce(legal, sent)) AS meant
    FROM cells LEFT JOIN allowed_codes USING (column_name)
),
profiles AS (
    SELECT system_patient_id, age_year, list(meant ORDER BY place) AS profile,
        string_agg(column_name, ',' ORDER BY place)
            FILTER (sent IS NOT NULL AND allowed IS NOT NULL AND legal IS NULL) AS illegal
    FROM respelled GROUP BY system_patient_id, age_year, codes
)
SELECT profile[1] AS sex, profile[2] AS race, profile[3] AS ethnicity, profile[4] AS dx_group, age_year,
    coalesce(illegal, '') AS miscoded, count(DISTINCT system_patient_id) AS n_patients
FROM profiles
GROUP BY ALL
HAVING n_patients BETWEEN 1 AND 4

-- uses: build_registry, registry_cells, allowed_codes
WITH certain AS (
    SELECT record.record_id, record.source_project, column_name, any_value(value) AS value
    FROM registry_cells c LEFT JOIN allowed_codes USING (column_name)
    WHERE column_name IN ('sex', 'race', 'ethnicity') AND c.value <> 'Unknown'
        AND (allowed IS NULL OR list_contains(allowed, c.value))
    GROUP BY ALL
    HAVING count(DISTINCT c.value) = 1
),
disputed AS (
    SELECT record_id, list(column_name) AS names
    FROM (SELECT record_id, column_name FROM certain GROUP BY ALL HAVING count(DISTINCT value) > 1)
    GROUP BY 1
),
records AS (
    SELECT record_id, string_agg(source_project, ',' ORDER BY source_project) AS sources, max(age) - min(age) AS spread
    FROM (
        SELECT record_id, source_project, min(age_diagnosis) FILTER (age_diagnosis BETWEEN 0 AND 120) AS age
        FROM build_registry GROUP BY ALL
    )
    WHERE record_id <> ''
    GROUP BY 1
)
SELECT record_id, sources, concat_ws(',',
    if('sex' IN names, 'sex', NULL), if('race' IN names, 'race', NULL), if('ethnicity' IN names, 'ethnicity', NULL),
    if(spread > 1, 'age_diagnosis', NULL)) AS conflicts
FROM records LEFT JOIN disputed USING (record_id)
WHERE conflicts <> ''

WITH RECURSIVE pointers AS (
    SELECT patient_id AS id, nullif(old_patient_id, patient_id) AS target
    FROM clean_gct_patients WHERE patient_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY patient_id)
),
walks AS (
    SELECT id AS patient_id, [id] AS path FROM pointers
    UNION ALL
    SELECT patient_id, list_append(path, target) FROM walks JOIN pointers ON id = path[-1]
    WHERE NOT list_contains(path, target)
)
SELECT patient_id, if(target IS NULL, path[-1], NULL) AS first_id, if(target IS NULL, len(path) - 1, NULL) AS n_steps,
    target IS NOT NULL AS in_cycle
FROM (SELECT patient_id, arg_max(path, len(path)) AS path FROM walks GROUP BY 1)
LEFT JOIN pointers ON id = path[-1]

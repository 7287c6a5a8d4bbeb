SELECT record_id, * EXCLUDE (record_id),
    min(received_at) OVER (PARTITION BY record_id) AS first_received_at,
    count(*) OVER (PARTITION BY record_id) AS n_versions
FROM clean_core_patients
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, row_no DESC) = 1

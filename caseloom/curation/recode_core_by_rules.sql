-- uses: core_cells, winning_rules
WITH recoded AS (
    SELECT record.row_no, column_name, value, if(found, dest_value, value) AS code
    FROM core_cells
    LEFT JOIN winning_rules ON sheet = 'core' AND source_var = column_name AND source_value IS NOT DISTINCT FROM value
    WHERE column_name IN ('record_id', 'sex', 'race', 'ethnicity', 'last_vital_status', 'first_event_type', 'dx_group',
        'metastasis_diagnosis')
)
SELECT row_no, codes['record_id'] AS record_id, codes['sex'] AS sex, codes['race'] AS race,
    codes['ethnicity'] AS ethnicity, codes['last_vital_status'] AS last_vital_status,
    codes['first_event_type'] AS first_event_type, codes['dx_group'] AS dx_group,
    codes['metastasis_diagnosis'] AS metastasis_diagnosis, n_changed
FROM (
    SELECT row_no, map_from_entries(list((column_name, code))) AS codes,
        (count(*) FILTER (code IS DISTINCT FROM value))::INT AS n_changed
    FROM recoded GROUP BY row_no
)

-- uses: core_cells
WITH shares AS (
    SELECT record.source_file AS file, dense_rank() OVER (ORDER BY record.source_file) AS place, column_name, value,
        count(*) / sum(count(*)) OVER (PARTITION BY record.source_file, column_name) AS share
    FROM core_cells
    WHERE record.source_file IS NOT NULL AND column_name IN (
        'sex', 'race', 'ethnicity', 'last_vital_status', 'first_event_type', 'dx_group', 'metastasis_diagnosis')
    GROUP BY record.source_file, column_name, value
),
deliveries AS (SELECT DISTINCT file, place FROM shares),
compared AS (
    SELECT coalesce(a.place, b.place + 1) AS place, coalesce(a.column_name, b.column_name) AS column_name,
        sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS drift,
        count(a.value) FILTER (b.share IS NULL) AS n_new_values,
        count(b.value) FILTER (a.share IS NULL) AS n_lost_values
    FROM shares a
    FULL JOIN shares b ON a.place = b.place + 1 AND a.column_name = b.column_name
        AND a.value IS NOT DISTINCT FROM b.value
    GROUP BY 1, 2
)
SELECT this.file AS source_file, column_name, previous.file AS previous_file, drift, n_new_values, n_lost_values
FROM compared c
JOIN deliveries this ON this.place = c.place
JOIN deliveries previous ON previous.place = c.place - 1

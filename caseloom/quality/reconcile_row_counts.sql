-- uses: stacked_stages, build_registry
WITH received AS (
    SELECT 'core' AS source_project, row_no AS source_row FROM core_patients
    UNION ALL SELECT 'ose', row_no FROM ose_clinical
    UNION ALL SELECT 'rms', row_no FROM rms_clinical
    UNION ALL SELECT 'pdx', row_no FROM pdx_patients
    UNION ALL SELECT 'gct', row_no FROM gct_patients
    UNION ALL SELECT 'solid', row_no FROM solid_clinical
),
fates AS (
    SELECT source_project, source_row, count(source_rank) AS fanout
    FROM received LEFT JOIN stacked_stages USING (source_project, source_row)
    GROUP BY ALL
),
published AS (
    SELECT source_project, count(*) AS n, count(*) - count(system_patient_id) AS n_null FROM build_registry GROUP BY 1
)
SELECT source_project, count(source_row) AS n_input, count(*) FILTER (fanout = 0) AS n_dropped,
    coalesce(sum(fanout - 1) FILTER (fanout > 0), 0)::BIGINT AS n_multiplied,
    coalesce(max(fanout), 0) AS max_fanout, coalesce(sum(fanout), 0)::BIGINT AS n_stage,
    n_stage - coalesce(max(n), 0) AS n_repeats, coalesce(max(n), 0) AS n_registry,
    coalesce(max(n_null), 0) AS n_without_id
FROM (VALUES ('core'), ('ose'), ('rms'), ('pdx'), ('gct'), ('solid')) sources(source_project)
LEFT JOIN fates USING (source_project)
LEFT JOIN published USING (source_project)
GROUP BY 1

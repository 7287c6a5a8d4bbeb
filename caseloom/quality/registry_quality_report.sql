-- uses: registry_cells, check_codebook_values, check_required_values, check_one_to_many_ids, check_age_order
SELECT check_name, n = 0 AS passed, n::BIGINT AS n_findings
FROM (
    SELECT 'columns' AS check_name, count(DISTINCT column_name) AS n
    FROM registry_cells ANTI JOIN clean_data_dictionary ON variable_name = column_name AND target_table = 'registry'
    UNION ALL SELECT 'codebook', count(DISTINCT (column_name, bad_value)) FROM check_codebook_values
    UNION ALL SELECT 'required', count(DISTINCT column_name) FROM check_required_values
    UNION ALL SELECT 'id_source_key', count(*) FROM check_one_to_many_ids WHERE check_name = 'source_key'
    UNION ALL SELECT 'id_record', count(*) FROM check_one_to_many_ids WHERE check_name = 'record'
    UNION ALL SELECT earlier_column, coalesce(sum(n_rows), 0)
    FROM (VALUES ('age_diagnosis'), ('age_first_event'), ('age_first_visit')) ages(earlier_column)
    LEFT JOIN check_age_order USING (earlier_column)
    GROUP BY 1
)

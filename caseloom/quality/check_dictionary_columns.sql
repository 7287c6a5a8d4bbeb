-- uses: core_cells
SELECT column_name, count(value) AS n_filled,
    EXISTS (FROM clean_data_dictionary WHERE variable_name = column_name) AS listed_elsewhere
FROM core_cells ANTI JOIN clean_data_dictionary ON variable_name = column_name AND target_table = 'registry'
GROUP BY column_name

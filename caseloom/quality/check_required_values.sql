-- uses: registry_cells, required_columns
SELECT record.source_project, column_name, count(*) - count(value) AS n_null, count(*) AS n_rows
FROM registry_cells JOIN required_columns USING (column_name)
GROUP BY ALL
HAVING n_null > 0

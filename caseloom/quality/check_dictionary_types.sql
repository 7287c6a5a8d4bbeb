-- uses: core_cells
WITH numeric_columns AS (
    SELECT variable_name AS column_name, bool_or(data_type = 'Integer') AS whole
    FROM clean_data_dictionary WHERE target_table = 'registry' AND data_type IN ('Float', 'Integer') GROUP BY 1
)
SELECT record.row_no, column_name, record.record_id, record.source_file, value AS bad_value
FROM (SELECT *, TRY_CAST(regexp_extract(trim(value, $blanks), $number) AS DOUBLE) AS number FROM core_cells)
JOIN numeric_columns USING (column_name)
WHERE is_text AND value <> 'Null' AND (number IS NULL OR whole AND number <> floor(number))

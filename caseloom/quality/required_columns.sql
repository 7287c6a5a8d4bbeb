-- The columns that some target table requires.
SELECT DISTINCT variable_name AS column_name FROM clean_data_dictionary WHERE is_nullable = 'No'

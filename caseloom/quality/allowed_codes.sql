-- The values that the codebook allows in each column that it names.
SELECT dest_var AS column_name, list(dest_value) AS allowed FROM clean_map_rules WHERE sheet = 'codebook' GROUP BY 1

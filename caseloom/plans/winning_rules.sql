-- The code rule that applies to each source value: of several with one key, the last.
SELECT sheet, source_var, source_value, dest_value, true AS found
FROM clean_map_rules
QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet, source_var, source_value)

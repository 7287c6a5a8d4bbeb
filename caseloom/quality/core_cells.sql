-- Every cell of the core export as text, with its row.
SELECT record, column_name, value, column_name NOT IN ('row_no', 'upi', 'received_at') AS is_text
FROM (SELECT COLUMNS(*)::VARCHAR, c AS record FROM clean_core_patients c)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record))))

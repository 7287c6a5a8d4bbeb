-- Every cell of the registry as text, with its row.
-- uses: build_registry
SELECT record, row_id, column_name, value,
    column_name NOT IN ('n_pathimg', 'upi') AND NOT starts_with(column_name, 'age_') AS is_text
FROM (SELECT COLUMNS(*)::VARCHAR, r AS record, row_number() OVER () AS row_id FROM build_registry r)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record, row_id))))

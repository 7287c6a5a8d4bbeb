-- uses: export_text_cells
SELECT input_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct, count(*) FILTER (trim(value, $blanks) <> value) AS n_padded,
    count(*) FILTER (regexp_matches(trim(value, $blanks), $number)) AS n_numbers,
    max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY input_name, column_name, value) AS n FROM export_text_cells)
GROUP BY ALL

SELECT trim(i.source_filename, $blanks) AS source_filename, count(*) AS n_rows, min(row_no) AS first_row,
    count(DISTINCT (source_name, trim(owner_id, $blanks))) FILTER (owner_id IS NOT NULL) AS n_owners,
    if(n_owners > 1, 'misfiled', 'repeated') AS verdict
FROM clean_path_images i
WHERE i.source_filename IS NOT NULL
GROUP BY 1
HAVING n_rows > 1

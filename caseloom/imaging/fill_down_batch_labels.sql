SELECT row_no, source_filename, last_value(i.batch_label IGNORE NULLS) OVER (ORDER BY row_no) AS batch_label,
    max(if(i.batch_label IS NULL, NULL, row_no)) OVER (ORDER BY row_no) AS label_row
FROM clean_path_images i

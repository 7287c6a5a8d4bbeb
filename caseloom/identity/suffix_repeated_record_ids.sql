SELECT row_no, record_id,
    if(record_id IS NULL, NULL, row_number() OVER (PARTITION BY record_id ORDER BY row_no)) AS occurrence,
    if(occurrence = 1, record_id, record_id || '_Dx' || occurrence) AS new_record_id
FROM clean_core_patients

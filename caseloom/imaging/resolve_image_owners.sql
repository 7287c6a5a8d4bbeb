SELECT i.row_no AS image_row, i.owner_id AS sample_id, s.parent_id AS procedure_id, p.parent_id AS patient_id,
    CASE WHEN s.row_no IS NULL THEN 'no_sample' WHEN p.row_no IS NULL THEN 'no_procedure'
        WHEN p.parent_id IN (SELECT d.patient_id FROM clean_pdx_patients d) THEN 'resolved'
        ELSE 'no_patient' END AS status
FROM clean_path_images i
LEFT JOIN clean_specimens s ON s.kind = 'sample' AND s.item_id IS NOT DISTINCT FROM i.owner_id
LEFT JOIN clean_specimens p ON p.kind = if(s.row_no IS NULL, NULL, 'procedure')
    AND p.item_id IS NOT DISTINCT FROM s.parent_id
WHERE i.source_name = 'pdx'

WITH outline AS (
    SELECT source_value, trim(last_value(dest_value IGNORE NULLS) OVER (ORDER BY row_no), $blanks) AS dx_group
    FROM (SELECT * FROM clean_map_rules WHERE sheet = 'dx_outline' QUALIFY row_no > min(row_no) OVER ())
),
chains AS (
    SELECT p.parent_id AS owner, count(*) AS n
    FROM clean_path_images i
    JOIN clean_specimens s ON s.kind = 'sample' AND s.item_id IS NOT DISTINCT FROM i.owner_id
    JOIN clean_specimens p ON p.kind = 'procedure' AND p.item_id IS NOT DISTINCT FROM s.parent_id
    WHERE i.source_name = 'pdx'
    GROUP BY 1
)
SELECT row_no AS source_row, 'REG_PDX_' || patient_id AS record_id, patient_id AS source_project_patient_id,
    sex, race, ethnicity, age_diagnosis_year AS age_diagnosis, metastasis_at_diagnosis AS metastasis_diagnosis,
    dx_group, if(n > 0, 'Yes', 'No') AS pathimg, coalesce(n, 0) AS n_pathimg,
    'pdx' AS source_project, 'reg_v20250115' AS data_version
FROM clean_pdx_patients
LEFT JOIN outline ON source_value IS NOT DISTINCT FROM diagnosis_final
LEFT JOIN chains ON owner = patient_id
WHERE dx_group IS DISTINCT FROM 'Normal tissue/no tumor'

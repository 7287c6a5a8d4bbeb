SELECT row_no, cohort,
    if(list_contains(listed, alias(COLUMNS(c.* EXCLUDE (row_no, cohort, received_at)))),
        COLUMNS(c.* EXCLUDE (row_no, cohort, received_at)), NULL)
FROM clean_rms_clinical c
LEFT JOIN (SELECT sheet, list(source_var) AS listed FROM clean_map_rules GROUP BY 1) ON sheet = cohort || '_columns'
WHERE cohort IN ('trial', 'pooled')

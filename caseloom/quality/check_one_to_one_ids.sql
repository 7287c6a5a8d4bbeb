SELECT system_patient_id, upi,
    count(*) OVER (PARTITION BY system_patient_id) AS n_upis, count(*) OVER (PARTITION BY upi) AS n_ids,
    count(*) AS n_rows, min(row_no) AS first_row
FROM clean_core_patients
WHERE system_patient_id IS NOT NULL AND upi IS NOT NULL
GROUP BY system_patient_id, upi
QUALIFY n_upis > 1 OR n_ids > 1

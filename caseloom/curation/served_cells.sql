-- Every text cell that a code sheet is applied to.
-- uses: export_text_cells
SELECT CASE input_name WHEN 'ose_clinical' THEN 'ose' WHEN 'core_patients' THEN 'core' ELSE part END AS sheet,
    column_name AS source_var, value, received_at
FROM export_text_cells
WHERE input_name IN ('ose_clinical', 'core_patients') OR part = 'trial'
    OR part = 'pooled' AND column_name <> 'event_type'
UNION ALL
SELECT 'pooled', 'event_type', event_type, received_at FROM clean_rms_events

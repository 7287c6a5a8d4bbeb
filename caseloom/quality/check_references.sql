WITH children AS (
    SELECT kind AS link, parent_id AS key FROM clean_specimens WHERE kind IN ('procedure', 'sample', 'biospecimen')
    UNION ALL SELECT source_name || '_image', if(source_name = 'rms', trim(owner_id, $blanks), owner_id)
    FROM clean_path_images
    UNION ALL SELECT 'visit', patient_id FROM clean_gct_visits
    UNION ALL SELECT 'event', trim(patient_usi, $blanks) FROM clean_rms_events
),
parents AS (
    SELECT 'procedure' AS link, patient_id AS key FROM clean_pdx_patients
    UNION ALL SELECT 'sample', item_id FROM clean_specimens WHERE kind = 'procedure'
    UNION ALL SELECT 'pdx_image', item_id FROM clean_specimens WHERE kind = 'sample'
    UNION ALL SELECT unnest(['biospecimen', 'core_image']), record_id FROM clean_core_patients
    UNION ALL SELECT unnest(['rms_image', 'event']), patient_usi FROM clean_rms_clinical
    UNION ALL SELECT 'visit', patient_id FROM clean_gct_patients
),
matched AS (
    SELECT link, key, coalesce(n, 0) AS n_parents
    FROM children LEFT JOIN (SELECT link, key, count(*) AS n FROM parents GROUP BY ALL) USING (link, key)
)
SELECT link, count(n_parents) AS n_children, count(n_parents) FILTER (key IS NULL) AS n_null,
    count(key) FILTER (n_parents = 0) AS n_orphan, count(key) FILTER (n_parents = 1) AS n_single,
    count(key) FILTER (n_parents > 1) AS n_multiple
FROM unnest(['procedure', 'sample', 'biospecimen', 'pdx_image', 'core_image', 'rms_image', 'visit', 'event'])
    links(link)
LEFT JOIN matched USING (link)
GROUP BY link

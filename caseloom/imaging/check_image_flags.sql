WITH counts AS (
    SELECT DISTINCT record_id,
        (SELECT count(*) FROM clean_specimens
            WHERE kind = 'biospecimen' AND parent_id = record_id AND availability_pathimg = 'Yes') AS n_flagged_yes,
        (SELECT count(*) FROM clean_specimens
            WHERE kind = 'biospecimen' AND parent_id = record_id AND availability_pathimg = 'No') AS n_flagged_no,
        (SELECT count(*) FROM clean_path_images WHERE source_name = 'core' AND owner_id = record_id) AS n_images
    FROM clean_core_patients
)
SELECT *, concat_ws(',',
    if(n_flagged_yes > 0 AND n_flagged_no > 0, 'conflicting_flags', NULL),
    if(n_flagged_yes > 0 AND n_images = 0, 'missing_slides', NULL),
    if(n_flagged_yes = 0 AND n_images > 0, 'hidden_slides', NULL)) AS problems
FROM counts
WHERE problems <> ''

-- uses: build_registry
SELECT source_project, dx_group, count(*) AS n_patients, count(images) AS n_imaged,
    n_imaged / n_patients AS imaged_share, coalesce(sum(images), 0)::BIGINT AS n_images,
    median(images::DOUBLE) AS median_images, max(images) AS max_images
FROM (
    SELECT source_project, dx_group,
        if(bool_or(pathimg = 'Yes'), coalesce(max(n_pathimg) FILTER (pathimg = 'Yes'), 0), NULL) AS images
    FROM build_registry WHERE system_patient_id IS NOT NULL
    GROUP BY source_project, dx_group, system_patient_id
)
GROUP BY 1, 2

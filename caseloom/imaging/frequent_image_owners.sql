SELECT source_name, trim(i.owner_id, $blanks) AS owner_id, count(*) AS approx_images,
    (sum(count(*)) OVER ())::BIGINT AS n_total
FROM clean_path_images i
WHERE i.owner_id IS NOT NULL
GROUP BY 1, 2
QUALIFY approx_images * 200 >= n_total

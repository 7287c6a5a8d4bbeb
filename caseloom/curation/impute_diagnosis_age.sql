WITH ages AS (
    SELECT row_no, dx_group,
        TRY_CAST(regexp_extract(trim(age_first_visit, $blanks), $number) AS DOUBLE) AS x,
        TRY_CAST(regexp_extract(trim(age_diagnosis, $blanks), $number) AS DOUBLE) AS y
    FROM clean_core_patients WHERE x BETWEEN 0 AND 120
),
fits AS (
    SELECT dx_group, if(grouping(dx_group) = 0, 'group', 'overall') AS model, count(*) AS n,
        regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM ages WHERE y BETWEEN 0 AND 120
    GROUP BY ROLLUP (dx_group)
    HAVING n >= 30 AND count(DISTINCT x) > 1
),
estimates AS (
    SELECT row_no, a.dx_group, x AS age_first_visit, coalesce(g.model, o.model, 'none') AS model,
        coalesce(g.n, o.n) AS n_train, coalesce(g.intercept + g.slope * x, o.intercept + o.slope * x) AS estimate
    FROM ages a LEFT JOIN fits g ON g.dx_group = a.dx_group LEFT JOIN fits o ON o.model = 'overall'
    WHERE y IS NULL OR y NOT BETWEEN 0 AND 120
)
SELECT * EXCLUDE (estimate), if(estimate < 0, 0, estimate) AS imputed_age FROM estimates

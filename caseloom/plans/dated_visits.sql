-- The visits, with their date as a time where it is readable.
SELECT * EXCLUDE (spelled, parsed),
    CASE WHEN year(parsed) >= 1
        AND regexp_full_match(spelled, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    THEN parsed END AS visit_time
FROM (
    SELECT *, trim(visit_date, $blanks) AS spelled,
        try_strptime(spelled, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) AS parsed
    FROM clean_gct_visits
)

WITH candidates AS (
    FROM dim_version_fpm WHERE type_version = 'Production' AND child <> ''
        AND currentmonth IS NOT NULL
)
SELECT periode AS as_of_month,
    (SELECT max([currentmonth, child])[2] FROM candidates WHERE currentmonth <= periode)
        AS current_version,
    (SELECT max([currentmonth, child])[2] FROM candidates) AS latest_version
FROM calendar

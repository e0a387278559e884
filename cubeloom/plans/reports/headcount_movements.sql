WITH spans AS (
    SELECT ressource,
        strftime(try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE), '%Y-%m')
            AS hired,
        strftime(try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE), '%Y-%m')
            AS departed
    FROM resources
    WHERE ressource IN (FROM persons)
)
SELECT *, avg(fte) OVER (
        PARTITION BY version_fpm, organisation, left(periode, 4) ORDER BY periode
    ) AS average_fte_ytd
FROM (
    SELECT version_fpm, periode, organisation, sum(v) AS fte,
        count(DISTINCT ressource) AS n_persons,
        count(DISTINCT ressource) FILTER (hired = periode) AS n_joiners,
        count(DISTINCT ressource) FILTER (departed = periode) AS n_leavers
    FROM base JOIN spans USING (ressource)
    WHERE measure = 'Effectif mensuel' AND v > 0
    GROUP BY ALL
)

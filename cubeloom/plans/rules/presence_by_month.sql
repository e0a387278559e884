WITH spans AS (
    SELECT ressource,
        try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS hired,
        try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS departed,
        unnest((SELECT list(periode) FROM calendar)) AS periode
    FROM resources
    WHERE ressource IN (FROM persons)
)
SELECT ressource, periode,
    CASE
        WHEN hired > last_day((periode || '-01')::DATE) OR departed < (periode || '-01')::DATE
            THEN NULL
        ELSE 1
    END AS taux_presence
FROM spans

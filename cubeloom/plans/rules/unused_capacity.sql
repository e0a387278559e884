WITH spans AS (
    SELECT ressource, poste,
        try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS hired,
        try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS departed,
        unnest((SELECT list(periode) FROM calendar)) AS periode
    FROM resources
    WHERE ressource IN (FROM persons)
),
used AS (
    SELECT version_fpm, periode, ressource, sum(v) AS n_days
    FROM base
    WHERE measure = 'Jours Produits & Absences'
    GROUP BY ALL
),
rates AS (SELECT poste, annee AS version_year, max(tjm) AS list_rate FROM taux_tj GROUP BY ALL)
SELECT version_fpm, periode, ressource, coalesce(n_days, 0) AS used_days,
    round(if(used_days > working_days, 0, working_days - used_days)::DECIMAL(38, 9), 2)::DOUBLE
        AS free_days,
    list_rate, free_days * list_rate AS potentiel_de_prod
FROM spans
JOIN calendar USING (periode)
JOIN versions ON version_year = left(periode, 4)
LEFT JOIN used USING (version_fpm, periode, ressource)
LEFT JOIN rates USING (poste, version_year)
WHERE type_version = 'Production' AND version_fpm IN (SELECT version_fpm FROM base)
    AND coalesce(hired <= last_day((periode || '-01')::DATE), true)
    AND coalesce(departed >= (periode || '-01')::DATE, true)

SELECT imputation, version_fpm, name AS label, sum(v) AS total,
    count(DISTINCT periode)::INT AS n_months
FROM base JOIN imputations USING (imputation)
WHERE measure = 'Production (€ HT)' AND annee = '2025' AND ressource <> 'Surproduction'
    AND version_fpm = (
        SELECT version_fpm FROM versions
        WHERE type_version = 'Production' AND currentmonth <= '2025-06'
        ORDER BY currentmonth DESC, version_fpm DESC
        LIMIT 1
    )
GROUP BY ALL

WITH monthly AS (
    SELECT periode, version_fpm, imputation, organisation, ressource,
        max(v) FILTER (measure = 'TJM Mensuel') AS sold,
        max(v) FILTER (measure = 'TJM Mensuel Acheté') AS bought
    FROM base
    GROUP BY ALL
),
december AS (
    SELECT annee, version_fpm, imputation, organisation, ressource,
        max(v) FILTER (measure = 'TJM Annuel') AS sold,
        max(v) FILTER (measure = 'TJM Annuel Acheté') AS bought
    FROM base
    WHERE periode = annee || '-12'
    GROUP BY ALL
)
SELECT periode, version_fpm, imputation, organisation, ressource,
    coalesce(m.sold, d.sold) AS tjm,
    CASE WHEN m.sold IS NOT NULL THEN 'monthly' WHEN d.sold IS NOT NULL THEN 'december' END
        AS tjm_source,
    coalesce(m.bought, d.bought) AS tjm_achete,
    CASE WHEN m.bought IS NOT NULL THEN 'monthly' WHEN d.bought IS NOT NULL THEN 'december' END
        AS tjm_achete_source
FROM base
JOIN monthly m USING (periode, version_fpm, imputation, organisation, ressource)
LEFT JOIN december d USING (annee, version_fpm, imputation, organisation, ressource)
WHERE measure = 'Jours produits (J/H)'

SELECT version_fpm, periode, sum(value_num) AS stored_total, count(*) AS n_imputations
FROM cells
WHERE indicateurs_analyse = 'Production (€ HT)' AND regexp_full_match(periode, '\d{4}')
    AND organisation = 'Total Groupe' AND ressource = 'Total Ressources'
    AND imputation IN (FROM imputation_leaves)
GROUP BY ALL

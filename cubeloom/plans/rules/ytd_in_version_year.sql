SELECT DISTINCT periode, version_fpm, imputation, organisation, ressource,
    sum(if(annee = version_year AND measure = 'Production (€ HT)', v, 0)) OVER so_far
        AS production_ytd,
    sum(if(annee = version_year AND measure = 'Jours produits (J/H)', v, 0)) OVER so_far
        AS jours_produits_ytd
FROM base LEFT JOIN versions USING (version_fpm)
WHERE measure IN ('Production (€ HT)', 'Jours produits (J/H)')
WINDOW so_far AS (
    PARTITION BY version_fpm, imputation, organisation, ressource, annee ORDER BY periode
)

SELECT version_fpm, annee, organisation,
    sum(if(measure = 'Production (€ HT)', v, 0)) AS production_eur,
    sum(if(measure = 'Jours produits (J/H)', v, 0)) AS produced_days,
    production_eur / nullif(produced_days, 0) AS day_rate,
    count(DISTINCT ressource) AS n_resources
FROM base
WHERE measure IN ('Production (€ HT)', 'Jours produits (J/H)') AND ressource <> 'Surproduction'
GROUP BY version_fpm, annee, organisation

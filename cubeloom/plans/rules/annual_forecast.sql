SELECT version_fpm, imputation, organisation,
    sum(if(measure = 'Production (€ HT)' AND periode <= currentmonth, v, 0)) AS production_ytd,
    sum(if(measure = 'Production (€ HT)' AND periode > currentmonth, v, 0)) AS production_remaining,
    production_ytd + production_remaining AS production_forecast,
    sum(if(measure = 'Jours produits (J/H)' AND periode <= currentmonth, v, 0)) AS days_ytd,
    sum(if(measure = 'Jours produits (J/H)' AND periode > currentmonth, v, 0)) AS days_remaining,
    days_ytd + days_remaining AS days_forecast
FROM base JOIN closing_versions USING (version_fpm)
WHERE measure IN ('Production (€ HT)', 'Jours produits (J/H)')
    AND type_version = 'Production' AND annee = left(currentmonth, 4)
GROUP BY version_fpm, imputation, organisation

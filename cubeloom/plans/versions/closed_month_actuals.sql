SELECT periode, version_fpm, imputation, organisation,
    round(sum(if(measure = 'Production (€ HT)', v, 0)::DECIMAL(38, 9)), 2)::DOUBLE
        AS production_eur,
    round(sum(if(measure = 'Jours produits (J/H)', v, 0)::DECIMAL(38, 9)), 2)::DOUBLE
        AS produced_days
FROM base
WHERE measure IN ('Production (€ HT)', 'Jours produits (J/H)') AND (periode, version_fpm) IN (
    SELECT currentmonth, max(version_fpm) FROM closing_versions
    WHERE type_version = 'Production'
    GROUP BY ALL
)
GROUP BY ALL

WITH lines AS (
    SELECT version_fpm, periode, organisation, imputation, ressource,
        bool_or(measure IN ('Jours produits (J/H)', 'Jours_imputés', 'Production (€ HT)'))
            AS counts,
        sum(if(measure = 'Jours produits (J/H)', v, 0)) AS produced,
        sum(if(measure = 'Jours_imputés', v, 0)) AS booked,
        sum(if(measure = 'Production (€ HT)', v, 0)) AS production,
        coalesce(max(v) FILTER (measure = 'TJM Mensuel'), max(v) FILTER (measure = 'TJM Annuel'), 0)
            AS rate
    FROM base JOIN imputations USING (imputation)
    WHERE forfait_regie = 'Forfait'
    GROUP BY ALL
)
SELECT version_fpm, periode, organisation, imputation,
    round((sum(produced) - sum(booked))::DECIMAL(38, 9), 4)::DOUBLE AS residual_days,
    sum(if(ressource = 'Surproduction', 0, booked * rate)) AS named_production,
    round((sum(production) - named_production)::DECIMAL(38, 9), 4)::DOUBLE AS residual_production
FROM lines
GROUP BY version_fpm, periode, organisation, imputation
HAVING bool_or(counts)

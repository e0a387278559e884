WITH lines AS (
    SELECT version_fpm, annee, ressource, periode, imputation, organisation, forfait_regie,
        sum(if(measure = 'Jours_imputés', v, 0)) AS booked,
        sum(if(measure = 'Jours produits (J/H)', v, 0)) AS produced,
        sum(if(measure = 'Prod_val_regie', v, 0)) AS billed,
        sum(if(measure = if(forfait_regie = 'Forfait', 'Jours_imputés', 'Jours_produits_regie'), v,
            0))
            AS adjusted,
        coalesce(max(v) FILTER (measure = 'TJM Mensuel'), max(v) FILTER (measure = 'TJM Annuel'), 0)
            AS rate
    FROM base JOIN imputations USING (imputation)
    WHERE ressource IN (FROM persons)
    GROUP BY ALL
)
SELECT version_fpm, annee, ressource, sum(booked) AS booked_days, sum(produced) AS produced_days,
    sum(adjusted) AS adjusted_days,
    sum(if(coalesce(forfait_regie, 'Forfait') = 'Forfait', adjusted * rate, billed))
        AS theoretical_eur,
    theoretical_eur / nullif(round(adjusted_days::DECIMAL(38, 9), 2)::DOUBLE, 0) AS theoretical_rate
FROM lines
GROUP BY version_fpm, annee, ressource

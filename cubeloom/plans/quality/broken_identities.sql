WITH lines AS (
    SELECT periode, version_fpm, imputation, organisation, ressource,
        map(list(measure), list(v)) AS c
    FROM base
    GROUP BY ALL
)
SELECT periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse,
    v AS stored_value,
    CASE measure
        WHEN 'Marge HT' THEN list_sum([c['Marge HT Régie'], c['Marge HT Forfait']])
        WHEN 'Prod_val_regie' THEN c['Jours_produits_regie'] * c['TJM Mensuel']
        WHEN 'Valorisation Acheté' THEN c['Jours Achetés'] * c['TJM Mensuel Acheté']
    END AS implied_value,
    round((v - implied_value)::DECIMAL(38, 9), 2)::DOUBLE AS difference
FROM base NATURAL JOIN lines
WHERE abs(difference) > 1

SELECT annee, version_fpm, imputation, organisation, ressource,
    round(sum(x) FILTER (measure = 'Prod_val_regie'), 2)::DOUBLE AS prod_val_regie,
    round(sum(x) FILTER (measure = 'Jours_produits_regie'), 2)::DOUBLE AS jours_produits_regie,
    round(sum(x) FILTER (measure = 'Jours_imputés'), 2)::DOUBLE AS jours_imputes,
    round(sum(x) FILTER (measure = 'Jours_consommés'), 2)::DOUBLE AS jours_consommes,
    round(sum(x) FILTER (measure = 'Marge HT Régie'), 2)::DOUBLE AS marge_ht_regie,
    round(sum(x) FILTER (measure = 'Marge HT Forfait'), 2)::DOUBLE AS marge_ht_forfait,
    round(sum(if(measure LIKE 'Marge%', x, 0)), 2)::DOUBLE AS marge_ht,
    count(DISTINCT periode)::INT AS n_months
FROM (SELECT *, v::DECIMAL(38, 9) AS x FROM base)
WHERE measure IN (
    'Prod_val_regie', 'Jours_produits_regie', 'Jours_imputés', 'Jours_consommés',
    'Marge HT Régie', 'Marge HT Forfait'
)
GROUP BY ALL

SELECT version_fpm, annee, grouping(organisation, forfait_regie, quarter_no)::INT AS level_no,
    organisation, forfait_regie, quarter_no,
    round(sum(if(measure = 'Production (€ HT)', x, 0)), 2)::DOUBLE AS production_eur,
    round(sum(if(measure = 'Jours produits (J/H)', x, 0)), 2)::DOUBLE AS produced_days,
    round(sum(if(measure LIKE 'Marge%', x, 0)), 2)::DOUBLE AS marge_ht
FROM (
    SELECT *, v::DECIMAL(38, 9) AS x, quarter((periode || '-01')::DATE)::INT AS quarter_no FROM base
)
JOIN imputations USING (imputation)
WHERE measure IN ('Production (€ HT)', 'Jours produits (J/H)', 'Marge HT Régie', 'Marge HT Forfait')
GROUP BY version_fpm, annee, CUBE (organisation, forfait_regie, quarter_no)

SELECT version_fpm, annee, organisation, client_id,
    sum(if(measure = 'Jours Achetés', v, 0)) AS bought_days,
    sum(if(measure = 'Valorisation Acheté', v, 0)) AS cost_eur,
    sum(if(measure = 'Montant Acheté (Raf)', v, 0)) AS committed_eur,
    sum(if(measure = 'Production (€ HT)', v, 0)) AS production_eur,
    cost_eur / nullif(bought_days, 0) AS buying_rate,
    production_eur / nullif(cost_eur, 0) AS resale_ratio,
    count(DISTINCT ressource) AS n_subcontractors
FROM base JOIN imputations USING (imputation) JOIN resources USING (ressource)
WHERE sous_traitant = '1' AND measure IN (
    'Jours Achetés', 'Valorisation Acheté', 'Montant Acheté (Raf)', 'Production (€ HT)'
)
GROUP BY version_fpm, annee, organisation, client_id

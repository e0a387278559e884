WITH lines AS (
    SELECT periode, version_fpm, imputation, organisation, ressource, forfait_regie,
        max(v) FILTER (measure = if(forfait_regie = 'Forfait', 'Jours_imputés',
            'Jours_produits_regie')) AS given,
        coalesce(max(v) FILTER (measure = 'TJM Mensuel'), max(v) FILTER (measure = 'TJM Annuel'))
            AS rate,
        CASE
            WHEN forfait_regie <> 'Forfait' THEN max(v) FILTER (measure = 'Prod_val_regie')
            WHEN ressource <> 'Surproduction' THEN given * rate
        END AS amount,
        max(v) FILTER (measure = 'Jours produits (J/H)') AS produced,
        max(v) FILTER (measure = 'Production (€ HT)') AS production
    FROM base JOIN imputations USING (imputation)
    GROUP BY periode, version_fpm, imputation, organisation, ressource, forfait_regie
),
figures AS (
    SELECT periode, version_fpm, imputation, organisation, ressource, given, amount
    FROM lines
    WHERE (forfait_regie, ressource) IS DISTINCT FROM ('Forfait', 'Surproduction')
        AND coalesce(given, amount) IS NOT NULL
    UNION ALL
    SELECT periode, version_fpm, imputation, organisation, 'Surproduction',
        round(sum(ifnull(produced, 0) - ifnull(given, 0))::DECIMAL(38, 9), 4)::DOUBLE,
        round(sum(ifnull(production, 0) - ifnull(amount, 0))::DECIMAL(38, 9), 4)::DOUBLE
    FROM lines
    WHERE forfait_regie = 'Forfait' AND coalesce(produced, given, production) IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT periode, version_fpm, ancestor, organisation, ressource,
        round(sum((ifnull(given, 0) * factor)::DECIMAL(38, 10)), 4) AS given,
        round(sum((ifnull(amount, 0) * factor)::DECIMAL(38, 10)), 4) AS amount
    FROM figures JOIN reach ON dimension = 'dim_imputation' AND descendant = imputation
    WHERE depth > 0
    GROUP BY ALL
)
SELECT periode, version_fpm, ancestor AS imputation, organisation, ressource,
    given::DOUBLE AS jours_produits_redresses, amount::DOUBLE AS production_theorique,
    amount::DOUBLE / nullif(round(given, 2), 0)::DOUBLE AS tjm_theorique
FROM totals

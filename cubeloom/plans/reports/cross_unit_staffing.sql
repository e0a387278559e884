WITH loans AS (
    SELECT version_fpm, annee, organisation AS lender, bu AS borrower,
        sum(if(measure = 'Jours produits (J/H)', v, 0)) AS lent_days,
        sum(if(measure = 'Production (€ HT)', v, 0)) AS lent_eur,
        count(DISTINCT ressource) AS n_persons
    FROM base JOIN imputations USING (imputation)
    WHERE measure IN ('Jours produits (J/H)', 'Production (€ HT)') AND ressource IN (FROM persons)
        AND bu NOT IN ('', organisation)
    GROUP BY ALL
)
SELECT a.*, round((a.lent_eur - coalesce(b.lent_eur, 0))::DECIMAL(38, 9), 2)::DOUBLE AS net_eur
FROM loans a LEFT JOIN loans b ON b.version_fpm = a.version_fpm AND b.annee = a.annee
    AND b.lender = a.borrower AND b.borrower = a.lender

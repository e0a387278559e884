WITH monthly AS (
    SELECT version_fpm, imputation, periode, annee,
        sum(if(measure = 'Budget (€ HT)', v, 0)) AS budget_eur,
        sum(if(measure = 'Production (€ HT)', v, 0)) AS production_eur,
        sum(if(measure = 'Production (€ HT)', v, -v)::DECIMAL(38, 9)) AS gap
    FROM base SEMI JOIN (FROM base WHERE measure = 'Budget (€ HT)') budgeted
        USING (version_fpm, annee, imputation)
    WHERE measure IN ('Budget (€ HT)', 'Production (€ HT)')
    GROUP BY ALL
)
SELECT * EXCLUDE (annee, gap), round(gap, 2)::DOUBLE AS variance_eur,
    round(sum(gap) OVER (PARTITION BY version_fpm, imputation, annee ORDER BY periode), 2)::DOUBLE
        AS variance_ytd,
    production_eur / nullif(budget_eur, 0) AS attainment
FROM monthly

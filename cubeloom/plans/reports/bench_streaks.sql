WITH bench AS (
    SELECT version_fpm, ressource, periode, (periode || '-01')::DATE AS first_day
    FROM base
    WHERE ressource IN (FROM persons) AND v > 0
    GROUP BY ALL
    HAVING bool_or(measure = 'Effectif mensuel') AND NOT bool_or(measure = 'Jours produits (J/H)')
),
marked AS (
    SELECT *, lag(first_day) OVER (PARTITION BY version_fpm, ressource ORDER BY periode)
        IS DISTINCT FROM first_day - INTERVAL 1 MONTH AS starts_run
    FROM bench
),
numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY version_fpm, ressource ORDER BY periode)
        AS run
    FROM marked
)
SELECT version_fpm, ressource, min(periode) AS first_month, max(periode) AS last_month,
    count(*)::INT AS n_months
FROM numbered
GROUP BY version_fpm, ressource, run

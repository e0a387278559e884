WITH output AS (
    SELECT *, if(measure = 'Production (€ HT)', v, 0) AS eur, v - eur AS n_days
    FROM base
    WHERE measure IN ('Production (€ HT)', 'Jours produits (J/H)')
),
lines AS (
    SELECT DISTINCT periode, version_fpm, imputation, organisation, ressource, annee,
        periode NOT LIKE '%-12' AS is_open
    FROM output
)
SELECT l.periode, version_fpm, imputation, organisation, ressource,
    sum(if(o.periode <= l.periode, eur, 0)) FILTER (is_open) AS production_accumulated,
    sum(if(o.periode <= l.periode, n_days, 0)) FILTER (is_open) AS days_accumulated,
    sum(if(o.periode > l.periode, eur, 0)) FILTER (is_open) AS production_to_go,
    sum(if(o.periode > l.periode, n_days, 0)) FILTER (is_open) AS days_to_go
FROM lines l JOIN output o USING (version_fpm, imputation, organisation, ressource, annee)
GROUP BY ALL

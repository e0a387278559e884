WITH projects AS (FROM imputations WHERE is_projet = '1'),
owners AS (
    SELECT imputation, coalesce(min(parent), imputation) AS project
    FROM projects LEFT JOIN (
        FROM edges
        WHERE dimension = 'dim_imputation' AND parent IN (SELECT imputation FROM projects)
    ) ON child = imputation
    GROUP BY imputation
),
margins AS (
    SELECT version_fpm, annee, project, bu,
        round(sum(if(measure = 'Production (€ HT)', x, 0)), 2)::DOUBLE AS production_eur,
        round(sum(if(measure = 'Marge HT Régie', x, 0)), 2)::DOUBLE AS marge_ht_regie,
        round(sum(if(measure = 'Marge HT Forfait', x, 0)), 2)::DOUBLE AS marge_ht_forfait,
        round(sum(if(measure LIKE 'Marge%', x, 0)), 2)::DOUBLE AS marge_ht
    FROM (SELECT *, v::DECIMAL(38, 9) AS x FROM base)
    JOIN owners USING (imputation)
    JOIN projects ON projects.imputation = project
    WHERE measure IN ('Production (€ HT)', 'Marge HT Régie', 'Marge HT Forfait')
    GROUP BY ALL
)
SELECT *, marge_ht / nullif(production_eur, 0) AS margin_rate,
    rank() OVER (PARTITION BY version_fpm, annee, bu ORDER BY marge_ht DESC)::INT AS ranking
FROM margins

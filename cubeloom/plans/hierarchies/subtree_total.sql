SELECT version_fpm, periode, sum(v) AS total, count(DISTINCT imputation) AS n_leaves
FROM base JOIN reach ON dimension = 'dim_imputation' AND descendant = imputation
WHERE measure = 'Production (€ HT)' AND ancestor = '1'
GROUP BY ALL

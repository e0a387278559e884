SELECT version_fpm, periode, indicateurs_analyse, ancestor AS node,
    round(sum((v * factor)::DECIMAL(38, 10)), 4)::DOUBLE AS total,
    count(DISTINCT imputation) AS n_leaves
FROM base JOIN reach ON dimension = 'dim_imputation' AND descendant = imputation AND depth > 0
WHERE measure IN ('Production (€ HT)', 'Jours_imputés')
GROUP BY ALL

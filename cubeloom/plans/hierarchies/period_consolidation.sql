SELECT version_fpm, ressource, ancestor AS node,
    round(sum((v * factor)::DECIMAL(38, 10)), 4)::DOUBLE AS booked_days,
    count(DISTINCT periode)::INT AS n_months
FROM base JOIN reach ON dimension = 'dim_periode' AND descendant = periode
WHERE measure = 'Jours_imputés'
    AND ancestor IN (SELECT member FROM nodes WHERE dimension = 'dim_periode')
GROUP BY ALL

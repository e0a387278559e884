WITH RECURSIVE amounts AS (
    SELECT version_fpm AS source_version, imputation, periode,
        sum(value_num) FILTER (indicateurs_analyse = 'Cumul_prod_val_forfait') AS progress,
        sum(value_num) FILTER (indicateurs_analyse = 'Budget_val_forfait') AS budget,
        sum(value_num) FILTER (indicateurs_analyse = 'Valorisation_jours_conso') AS valued
    FROM cells JOIN imputations USING (imputation)
    WHERE forfait_regie = 'Forfait'
        AND organisation IN (FROM organisation_leaves) AND ressource IN (FROM ressource_leaves)
    GROUP BY ALL
),
chain AS (
    SELECT version_fpm, printf('%s-%02d', left(currentmonth, 4), m) AS periode,
        if(periode < currentmonth, 'past', if(periode = currentmonth, 'current', 'future'))
            AS basis,
        [version_fpm] AS seen, currentmonth, previousfpm
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM closing_versions)
    UNION ALL
    SELECT c.version_fpm, c.periode, c.basis, list_append(seen, p.version_fpm),
        p.currentmonth, p.previousfpm
    FROM chain c JOIN closing_versions p ON p.version_fpm = c.previousfpm
    WHERE c.periode < c.currentmonth AND NOT list_contains(seen, p.version_fpm)
)
SELECT c.version_fpm, a.imputation, c.periode,
    round(
        if(
            c.periode = c.currentmonth,
            a.progress - coalesce(b.progress, 0),
            coalesce(a.budget, a.valued)
        )::DECIMAL(38, 9),
        2
    )::DOUBLE AS prod_val_forfait,
    basis, a.source_version
FROM chain c
JOIN amounts a ON a.source_version = seen[-1] AND a.periode = c.periode
LEFT JOIN amounts b ON b.source_version = a.source_version AND b.imputation = a.imputation
    AND b.periode = strftime(try_cast(c.periode || '-01' AS DATE) - 1, '%Y-%m')
WHERE c.periode >= c.currentmonth AND prod_val_forfait IS NOT NULL

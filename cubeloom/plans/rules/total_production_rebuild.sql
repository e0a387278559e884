WITH RECURSIVE amounts AS (
    SELECT version_fpm AS source_version, imputation, periode, unit,
        sum(value_num) FILTER (indicateurs_analyse = evidence[1]) AS progress,
        sum(value_num) FILTER (indicateurs_analyse = evidence[2]) AS budget,
        sum(value_num) FILTER (indicateurs_analyse = evidence[3]) AS consumed
    FROM cells JOIN imputations USING (imputation)
    JOIN (
        VALUES
            ('eur', ['Cumul_prod_val_forfait', 'Budget_val_forfait', 'Valorisation_jours_conso']),
            ('days', ['Cumul_prod_jh_forfait', 'Budget_jh_forfait', 'Jours_consommés'])
    ) AS units(unit, evidence) ON list_contains(evidence, indicateurs_analyse)
    WHERE forfait_regie = 'Forfait'
        AND organisation IN (FROM organisation_leaves) AND ressource IN (FROM ressource_leaves)
    GROUP BY ALL
),
chain AS (
    SELECT version_fpm, printf('%s-%02d', left(currentmonth, 4), m) AS periode,
        [version_fpm] AS seen, currentmonth, previousfpm
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM closing_versions)
    UNION ALL
    SELECT c.version_fpm, c.periode, list_append(seen, p.version_fpm), p.currentmonth, p.previousfpm
    FROM chain c JOIN closing_versions p ON p.version_fpm = c.previousfpm
    WHERE c.periode < c.currentmonth AND NOT list_contains(seen, p.version_fpm)
),
recognised AS (
    SELECT c.version_fpm, c.periode, a.imputation AS holder, a.unit,
        round(
            if(
                c.periode = c.currentmonth,
                a.progress - coalesce(b.progress, 0),
                coalesce(a.budget, a.consumed)
            )::DECIMAL(38, 9),
            2
        )::DOUBLE AS figure
    FROM chain c
    JOIN amounts a ON a.source_version = seen[-1] AND a.periode = c.periode
    LEFT JOIN amounts b ON b.source_version = a.source_version AND b.imputation = a.imputation
        AND b.unit = a.unit
        AND b.periode = strftime(try_cast(c.periode || '-01' AS DATE) - 1, '%Y-%m')
    WHERE c.periode >= c.currentmonth AND figure IS NOT NULL
),
children AS (
    SELECT parent, child, end_date_value
    FROM edges JOIN imputations ON dimension = 'dim_imputation' AND child = imputation
),
topmost AS (
    FROM recognised ANTI JOIN (
        SELECT version_fpm, periode, unit, child AS holder
        FROM recognised JOIN children ON parent = holder
    ) USING (version_fpm, periode, unit, holder)
),
parts AS (
    SELECT version_fpm, periode, coalesce(child, holder) AS imputation, unit AS part,
        figure / count(*) OVER (PARTITION BY version_fpm, periode, unit, holder) AS v
    FROM topmost JOIN closing_versions USING (version_fpm)
    LEFT JOIN children ON parent = holder
        AND (ifnull(end_date_value, 0) = 0 OR end_date_value >= currentmonthvalue1)
    UNION ALL
    SELECT version_fpm, periode, imputation, measure, v
    FROM base JOIN closing_versions USING (version_fpm)
    WHERE measure IN ('Prod_val_regie', 'Jours_produits_regie') AND annee = left(currentmonth, 4)
)
SELECT version_fpm, periode, imputation,
    sum(if(part = 'Prod_val_regie', v, 0)) AS prod_val_regie,
    sum(if(part = 'eur', v, 0)) AS prod_val_forfait,
    prod_val_regie + prod_val_forfait AS production_eur,
    sum(if(part = 'Jours_produits_regie', v, 0)) AS jours_produits_regie,
    sum(if(part = 'days', v, 0)) AS jours_produits_forfait,
    jours_produits_regie + jours_produits_forfait AS jours_produits_jh
FROM parts
GROUP BY version_fpm, periode, imputation

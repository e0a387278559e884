WITH progress AS (
    SELECT version_fpm, imputation AS project, periode, sum(value_num) AS declared
    FROM cells JOIN imputations USING (imputation)
    WHERE indicateurs_analyse = 'Cumul_prod_val_forfait' AND forfait_regie = 'Forfait'
        AND imputation IN (SELECT member FROM nodes WHERE dimension = 'dim_imputation')
        AND organisation IN (FROM organisation_leaves) AND ressource IN (FROM ressource_leaves)
    GROUP BY ALL
),
amounts AS (
    SELECT a.version_fpm, a.project, currentmonthvalue1,
        round((a.declared - coalesce(b.declared, 0))::DECIMAL(38, 9), 2)::DOUBLE AS project_amount
    FROM progress a
    JOIN closing_versions v ON v.version_fpm = a.version_fpm AND v.currentmonth = a.periode
    LEFT JOIN progress b ON b.version_fpm = a.version_fpm AND b.project = a.project
        AND b.periode = strftime(try_cast(a.periode || '-01' AS DATE) - 1, '%Y-%m')
),
children AS (
    SELECT parent, imputation, end_date_value
    FROM edges JOIN imputations ON dimension = 'dim_imputation' AND child = imputation
)
SELECT version_fpm, project, imputation, project_amount,
    count(imputation) OVER (PARTITION BY version_fpm, project)::INT AS n_active,
    project_amount / count(*) OVER (PARTITION BY version_fpm, project) AS prod_val_forfait
FROM amounts LEFT JOIN children ON parent = project
    AND (end_date_value IS NULL OR end_date_value = 0 OR end_date_value >= currentmonthvalue1)

WITH levelled AS (
    SELECT periode, version_fpm, indicateurs_analyse AS measure,
        imputation IN (SELECT member FROM nodes WHERE dimension = 'dim_imputation')
        OR organisation IN (SELECT member FROM nodes WHERE dimension = 'dim_organisation')
        OR ressource IN (SELECT member FROM nodes WHERE dimension = 'dim_ressource') AS is_total
    FROM cells
    WHERE periode <> '~'
),
keyed AS (
    SELECT 'period' AS request, [periode] AS group_key, * FROM levelled
    UNION ALL SELECT 'measure', [periode, measure], * FROM levelled
    UNION ALL SELECT 'version', [periode, version_fpm], * FROM levelled
    UNION ALL SELECT 'both', [periode, version_fpm, measure], * FROM levelled
    UNION ALL
    SELECT 'base', [periode, version_fpm, measure], periode, version_fpm, measure, false FROM base
),
sums AS (
    SELECT request, group_key, count(DISTINCT measure) AS n_measures,
        count(DISTINCT version_fpm) AS n_versions, count(DISTINCT is_total) AS n_levels
    FROM keyed
    GROUP BY ALL
)
SELECT request, count(group_key) AS n_groups,
    count(*) FILTER (n_measures > 1) AS n_mixed_measures,
    count(*) FILTER (n_versions > 1) AS n_mixed_versions,
    count(*) FILTER (n_levels > 1) AS n_mixed_levels,
    n_mixed_measures + n_mixed_versions + n_mixed_levels = 0 AS is_safe
FROM (SELECT unnest(['period', 'measure', 'version', 'both', 'base']) AS request)
LEFT JOIN sums USING (request)
GROUP BY request

WITH first_run AS (
    SELECT table_name, count(null_columns) AS n_rows,
        count(*) FILTER (list_count(null_columns) > 0) AS n_bad
    FROM built_tables LEFT JOIN built_rows USING (table_name)
    GROUP BY ALL
),
gated AS (
    SELECT *, table_name = 'analyse_calc' AND EXISTS (
        FROM first_run
        WHERE n_bad > 0
            AND table_name IN ('analyse', 'dim_imputation', 'dim_periode', 'dim_version_fpm')
    ) AS is_skipped
    FROM first_run
),
second_run AS (
    FROM first_run WHERE table_name <> 'analyse_calc'
    UNION ALL
    SELECT 'analyse_calc', count(*), count(*) FILTER (imputation IS NULL)
    FROM wide_rows
    WHERE version_fpm IS NOT NULL AND has_measure
)
SELECT 1 AS run_no, table_name, if(is_skipped, 'skipped', if(n_bad > 0, 'fail', 'pass')) AS status,
    if(is_skipped, NULL, n_rows) AS n_rows, if(is_skipped, NULL, n_bad) AS n_bad_rows
FROM gated
UNION ALL
SELECT 2, table_name, if(is_skipped OR g.n_bad > 0, 'rebuilt', 'kept'), s.n_rows - s.n_bad, s.n_bad
FROM gated g JOIN second_run s USING (table_name)

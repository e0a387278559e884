WITH variants AS (
    SELECT 'dim_periode' AS dimension, child,
        count(DISTINCT [COLUMNS(* EXCLUDE (parent, child, weight))])
    FROM dim_periode GROUP BY child
    UNION ALL BY NAME
    SELECT 'dim_version_fpm' AS dimension, child,
        count(DISTINCT [COLUMNS(* EXCLUDE (parent, child, weight))])
    FROM dim_version_fpm GROUP BY child
    UNION ALL BY NAME
    SELECT 'dim_imputation' AS dimension, child,
        count(DISTINCT [COLUMNS(* EXCLUDE (parent, child, weight))])
    FROM dim_imputation GROUP BY child
    UNION ALL BY NAME
    SELECT 'dim_organisation' AS dimension, child,
        count(DISTINCT [COLUMNS(* EXCLUDE (parent, child, weight))])
    FROM dim_organisation GROUP BY child
    UNION ALL BY NAME
    SELECT 'dim_ressource' AS dimension, child,
        count(DISTINCT [COLUMNS(* EXCLUDE (parent, child, weight))])
    FROM dim_ressource GROUP BY child
    UNION ALL BY NAME
    SELECT 'dim_indicateurs_analyse' AS dimension, child, count(DISTINCT [alias]) AS alias
    FROM dim_indicateurs_analyse GROUP BY child
),
used AS (
    SELECT 'dim_' || axis AS dimension, child, count(*) AS n_rows
    FROM (UNPIVOT cube_analyse ON COLUMNS(* EXCLUDE value_raw) INTO NAME axis VALUE child)
    GROUP BY ALL
)
SELECT dimension, child AS member_name, attribute_name, n::INT AS n_values,
    coalesce(n_rows, 0) AS n_cube_rows
FROM (UNPIVOT variants ON COLUMNS(* EXCLUDE (dimension, child)) INTO NAME attribute_name VALUE n)
LEFT JOIN used USING (dimension, child)
WHERE child <> '' AND n > 1

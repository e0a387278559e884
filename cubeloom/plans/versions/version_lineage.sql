WITH RECURSIVE chain AS (
    SELECT version_fpm, [version_fpm] AS seen, previousfpm, type_version FROM versions
    UNION ALL
    SELECT c.version_fpm, list_append(seen, p.version_fpm), p.previousfpm, p.type_version
    FROM chain c JOIN versions p ON p.version_fpm = c.previousfpm
    WHERE NOT list_contains(seen, p.version_fpm)
),
sizes AS (SELECT version_fpm AS counted, count(*) AS n_rows FROM cube_analyse GROUP BY ALL)
SELECT version_fpm, seen[-1] AS ancestor, (len(seen) - 1)::INT AS n_steps,
    type_version AS ancestor_type, coalesce(n_rows, 0) AS ancestor_rows
FROM chain LEFT JOIN sizes ON counted = seen[-1]

WITH totals AS (
    FROM cells
    WHERE imputation IN (FROM imputation_leaves) AND (
        periode IN (SELECT member FROM nodes WHERE dimension = 'dim_periode')
        OR organisation IN (SELECT member FROM nodes WHERE dimension = 'dim_organisation')
        OR ressource IN (SELECT member FROM nodes WHERE dimension = 'dim_ressource')
    )
),
used AS MATERIALIZED (
    FROM reach
    WHERE (dimension, ancestor) IN (
        SELECT 'dim_periode', periode FROM totals
        UNION SELECT 'dim_organisation', organisation FROM totals
        UNION SELECT 'dim_ressource', ressource FROM totals
    )
),
sums AS (
    SELECT p.ancestor AS periode, version_fpm, imputation, o.ancestor AS organisation,
        r.ancestor AS ressource, indicateurs_analyse,
        sum((v * p.factor * o.factor * r.factor)::DECIMAL(38, 10)) AS details
    FROM base b
    JOIN used p ON p.dimension = 'dim_periode' AND p.descendant = b.periode
    JOIN used o ON o.dimension = 'dim_organisation' AND o.descendant = b.organisation
    JOIN used r ON r.dimension = 'dim_ressource' AND r.descendant = b.ressource
    WHERE measure IN (SELECT indicateurs_analyse FROM totals)
    GROUP BY ALL
)
SELECT * EXCLUDE (value_num, details), value_num AS stored_value,
    round(coalesce(details, 0), 4)::DOUBLE AS recomputed_value,
    round(value_num::DECIMAL(38, 10) - coalesce(details, 0), 4)::DOUBLE AS difference,
    abs(difference) < 0.005 AS agrees
FROM totals NATURAL LEFT JOIN sums

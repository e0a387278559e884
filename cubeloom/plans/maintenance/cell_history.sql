WITH entered AS (
    SELECT periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse,
        entered_at AS valid_from, last(value_num ORDER BY update_id) AS value_num
    FROM writes
    GROUP BY ALL
),
states AS (
    SELECT *, [periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse]
        AS cell
    FROM (
        FROM entered
        UNION ALL BY NAME
        FROM (SELECT DISTINCT * EXCLUDE (valid_from, value_num) FROM entered)
        NATURAL LEFT JOIN cells
    )
),
changes AS (
    FROM states
    QUALIFY valid_from IS NULL OR value_num IS DISTINCT FROM
        lag(value_num) OVER (PARTITION BY cell ORDER BY valid_from NULLS FIRST)
)
SELECT * EXCLUDE (cell, value_num, valid_from), row_number() OVER in_order::INT AS state_no,
    value_num, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY cell ORDER BY valid_from NULLS FIRST)

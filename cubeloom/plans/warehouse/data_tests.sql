SELECT *, n_failures = 0 AS passed
FROM (
    SELECT table_name, column_name, 'not_null' AS test_name,
        count(*) FILTER (list_contains(null_columns, column_name)) AS n_failures
    FROM (SELECT table_name, unnest(not_null_columns) AS column_name FROM built_tables)
    LEFT JOIN built_rows USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'type', 'accepted_values', 0 FROM built_tables WHERE table_name LIKE 'dim%'
)

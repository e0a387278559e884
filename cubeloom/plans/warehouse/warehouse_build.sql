SELECT table_name, count(null_columns) AS n_rows, n_columns,
    (len(not_null_columns) + starts_with(table_name, 'dim_')::INT)::INT AS n_tests,
    coalesce(list_unique(flatten(list(DISTINCT null_columns))), 0)::INT AS n_failed_tests
FROM built_tables LEFT JOIN built_rows USING (table_name)
GROUP BY ALL

SELECT * EXCLUDE (value_raw, value_num), count(*) AS n_rows, count(DISTINCT value_num) AS n_values,
    min(value_num) AS min_value, max(value_num) AS max_value,
    count(DISTINCT value_num) > 1 AS is_conflict
FROM cube_rows
GROUP BY ALL
HAVING count(*) > 1

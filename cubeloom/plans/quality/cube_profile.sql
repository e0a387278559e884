SELECT version_fpm,
    CASE
        WHEN regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])') THEN 'month'
        WHEN regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])_YTD') THEN 'ytd'
        WHEN regexp_full_match(periode, '\d{4}-Q[1-4]') THEN 'quarter'
        WHEN regexp_full_match(periode, '\d{4}') THEN 'year'
        WHEN periode = 'All Months' THEN 'all'
        WHEN periode = '~' THEN 'technical'
        ELSE 'other'
    END AS grain,
    count(*) AS n_rows,
    count(*) - count(
        periode || version_fpm || imputation || organisation || ressource || indicateurs_analyse
    ) AS n_null_coordinates,
    count(*) - count(value_num) AS n_not_number,
    count(*) FILTER (value_num = 0) AS n_zero,
    count(DISTINCT imputation) AS n_imputations,
    count(DISTINCT indicateurs_analyse) AS n_measures,
    max(length(value_raw))::INT AS max_value_length
FROM cube_rows
GROUP BY ALL

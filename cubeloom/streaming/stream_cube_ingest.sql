SELECT version_fpm,
    CASE
        WHEN coalesce(periode, '~') = '~' THEN 'dropped'
        WHEN version_fpm || imputation || organisation || ressource || indicateurs_analyse IS NULL
            OR value_num IS NULL THEN 'quarantined'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS n_rows, coalesce(sum(abs(value_num)), 0) AS checksum
FROM cube_rows
GROUP BY ALL

SELECT row_number() OVER (
        ORDER BY n_rows DESC, version_fpm NULLS LAST, periode NULLS LAST,
            indicateurs_analyse NULLS LAST
    )::INT AS row_no,
    *, count(*) OVER () AS total_rows
FROM (SELECT version_fpm, periode, indicateurs_analyse, count(*) AS n_rows FROM facts GROUP BY ALL)
QUALIFY row_no <= 100

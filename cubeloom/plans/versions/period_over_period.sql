WITH monthly AS (
    SELECT version_fpm, imputation, periode, sum(v) AS eur
    FROM base
    WHERE measure = 'Production (€ HT)'
    GROUP BY ALL
)
SELECT a.version_fpm, a.imputation, a.periode, a.eur AS production_eur,
    m.eur AS previous_month_eur, y.eur AS previous_year_eur,
    a.eur / nullif(m.eur, 0) AS month_ratio, a.eur / nullif(y.eur, 0) AS year_ratio
FROM monthly a
LEFT JOIN calendar USING (periode)
LEFT JOIN monthly m
    ON m.version_fpm = a.version_fpm AND m.imputation = a.imputation AND m.periode = month_before
LEFT JOIN monthly y
    ON y.version_fpm = a.version_fpm AND y.imputation = a.imputation AND y.periode = year_before

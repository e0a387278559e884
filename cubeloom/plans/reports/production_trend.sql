WITH monthly AS (
    SELECT version_fpm, client_id, try_cast(right(currentmonth, 2) AS INT) AS n_months,
        try_cast(right(periode, 2) AS INT) AS x, sum(v) AS y
    FROM base JOIN imputations USING (imputation) JOIN closing_versions USING (version_fpm)
    WHERE measure = 'Production (€ HT)' AND client_id <> '' AND type_version = 'Production'
        AND annee = left(currentmonth, 4) AND periode <= currentmonth AND n_months >= 3
    GROUP BY ALL
),
points AS (
    SELECT *, unnest(range(1, n_months + 1)) AS x
    FROM (SELECT DISTINCT version_fpm, client_id, n_months FROM monthly)
),
fits AS (
    SELECT version_fpm, client_id, n_months,
        regr_slope(coalesce(y, 0), x) AS a, regr_intercept(coalesce(y, 0), x) AS b
    FROM points NATURAL LEFT JOIN monthly
    GROUP BY ALL
)
SELECT * EXCLUDE (a, b), round(a::DECIMAL(38, 9), 4)::DOUBLE AS slope,
    round(b::DECIMAL(38, 9), 4)::DOUBLE AS intercept,
    round((b + a * (n_months + 1))::DECIMAL(38, 9), 4)::DOUBLE AS next_month_eur
FROM fits

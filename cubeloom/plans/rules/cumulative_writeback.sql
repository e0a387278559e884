WITH sources AS (
    FROM base JOIN versions USING (version_fpm)
    JOIN (
        VALUES
            ('Production (€ HT)', 'Production € (YTD)', 'Production (prev année)'),
            ('Jours produits (J/H)', 'Jours produits (YTD)', 'Jours produits (prev année)')
    ) AS derived(measure, to_date, forecast) USING (measure)
),
contributions AS (
    SELECT printf('%s-%02d_YTD', annee, m) AS periode, version_fpm, imputation, organisation,
        ressource, to_date AS indicateurs_analyse, v
    FROM (SELECT *, unnest(range(right(periode, 2)::INT, 13)) AS m FROM sources)
    WHERE annee = version_year
    UNION ALL
    SELECT annee, version_fpm, imputation, organisation, ressource, forecast, v
    FROM sources SEMI JOIN closing_versions USING (version_fpm)
    WHERE type_version = 'Production' AND annee = left(currentmonth, 4)
    UNION ALL
    SELECT periode, version_fpm, imputation, organisation, ressource, other_name, value_num
    FROM cells JOIN (
        VALUES
            ('Prod_val_regie', 'Cumul_prod_val_regie'),
            ('Jours_produits_regie', 'Cumul_prod_jh_regie'),
            ('Jours_consommés', 'Jours consommés (YTD)')
    ) AS aliases(indicateurs_analyse, other_name) USING (indicateurs_analyse)
    WHERE regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])_YTD')
)
SELECT * EXCLUDE (v), round(sum(v::DECIMAL(38, 10)), 4)::DOUBLE AS value_num
FROM contributions
GROUP BY ALL

SELECT version_fpm, annee, ressource, sum(n_days) AS absence_days, count(*)::INT AS n_months,
    first(periode ORDER BY round(n_days::DECIMAL(38, 9), 2) DESC, periode) AS peak_month
FROM (
    SELECT version_fpm, annee, ressource, periode, sum(v) AS n_days
    FROM base
    WHERE measure = 'Jours absences' AND imputation = 'Congés' AND ressource IN (FROM persons)
    GROUP BY ALL
)
GROUP BY ALL

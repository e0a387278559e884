WITH judged AS (
    SELECT *, measure = 'Jours absences' AND imputation = 'Congés' AS is_absence,
        measure = if(forfait_regie = 'Forfait', 'Jours_imputés', 'Jours_produits_regie')
            AND imputation IN (
                SELECT descendant FROM reach WHERE dimension = 'dim_imputation' AND ancestor = '1'
            ) AS is_adjusted
    FROM base JOIN imputations USING (imputation)
    WHERE ressource IN (FROM persons)
)
SELECT version_fpm, periode, ressource, sum(if(is_absence, v, 0)) AS absence_days,
    sum(if(is_adjusted, v, 0)) AS adjusted_days, sum(v) AS used_days,
    sum(v) / max(working_days) AS taux_utilisation
FROM judged LEFT JOIN calendar USING (periode)
WHERE is_absence OR is_adjusted
GROUP BY ALL

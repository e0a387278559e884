SELECT *, rank() OVER (ORDER BY production_ytd_eur DESC NULLS LAST)::INT AS ranking
FROM (
    SELECT organisation, round(sum(value_num)::DECIMAL(38, 9), 2)::DOUBLE AS production_ytd_eur
    FROM cube_rows
    WHERE indicateurs_analyse = 'Production (€ HT)' AND version_fpm = 'FPM_2025_06'
        AND periode = '2025-06_YTD'
        AND imputation IN (FROM imputation_leaves) AND ressource IN (FROM ressource_leaves)
        AND organisation NOT IN ('Total Groupe', 'Ombrelac Conseil', '~')
    GROUP BY ALL
)

SELECT *, rank() OVER (ORDER BY production_eur DESC NULLS LAST)::INT AS ranking
FROM (
    SELECT nom_complet, round(sum(value_num)::DECIMAL(38, 9), 2)::DOUBLE AS production_eur
    FROM leaf_rows JOIN (SELECT DISTINCT child, nom_complet FROM dim_ressource) ON child = ressource
    WHERE indicateurs_analyse = 'Production (€ HT)' AND version_fpm = 'FPM_2025_06'
        AND periode = '2025' AND ressource <> 'Surproduction'
    GROUP BY ALL
)

WITH projects AS (
    SELECT DISTINCT child AS imputation, name AS projet
    FROM dim_imputation
    WHERE bu = 'BU Énergie & Réseaux' AND forfait_regie = 'Régie' AND is_projet = '1'
)
SELECT *, rank() OVER (ORDER BY jours_produits DESC NULLS LAST)::INT AS ranking
FROM (
    SELECT projet, round(sum(value_num)::DECIMAL(38, 9), 2)::DOUBLE AS jours_produits
    FROM leaf_rows JOIN projects USING (imputation)
    WHERE indicateurs_analyse = 'Jours_produits_regie' AND version_fpm = 'FPM_2025_06'
        AND periode = '2025'
    GROUP BY ALL
)

WITH stored AS (
    SELECT left(periode, 7) AS periode, version_fpm, imputation, organisation, ressource,
        max(value_num) FILTER (indicateurs_analyse = 'Prod_val_regie') AS cumul_prod_val_regie,
        max(value_num) FILTER (indicateurs_analyse = 'Jours_produits_regie') AS cumul_prod_jh_regie,
        max(value_num) FILTER (indicateurs_analyse = 'Jours_consommés') AS jours_consommes_ytd
    FROM cells
    WHERE regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])_YTD')
        AND indicateurs_analyse IN ('Prod_val_regie', 'Jours_produits_regie', 'Jours_consommés')
    GROUP BY ALL
)
SELECT periode, version_fpm, imputation, organisation, ressource, value_num AS prod_val_regie,
    cumul_prod_val_regie, cumul_prod_jh_regie, jours_consommes_ytd
FROM stored NATURAL LEFT JOIN (FROM cells WHERE indicateurs_analyse = 'Prod_val_regie')

WITH scopes AS (
    SELECT imputation, imputation AS part FROM imputations
    UNION
    SELECT parent, child FROM edges WHERE dimension = 'dim_imputation'
)
SELECT p.imputation, name, client_name,
    sum(if(measure = 'Raf_prod_val_forfait', v, 0)) AS remaining_eur,
    sum(if(measure = 'Raf_prod_jh_forfait', v, 0)) AS remaining_days,
    max(periode) AS last_month
FROM imputations p
JOIN scopes USING (imputation)
LEFT JOIN base ON base.imputation = part AND version_fpm = 'FPM_2025_06'
    AND measure IN ('Raf_prod_val_forfait', 'Raf_prod_jh_forfait')
WHERE p.imputation IN (
    SELECT child FROM dim_imputation WHERE is_actif = '1' AND forfait_regie = 'Forfait'
)
GROUP BY ALL

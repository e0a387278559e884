WITH merged AS (
    SELECT periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse,
        c.value_num AS old_value, if(update_id IS NULL, c.value_num, w.value_num) AS new_value
    FROM cells c FULL JOIN latest_writes w
        USING (periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse)
    WHERE regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])')
        AND indicateurs_analyse IN ('Prod_val_regie', 'Jours_produits_regie', 'Jours_imputés')
),
accumulated AS (
    SELECT *, round(sum(old_value::DECIMAL(38, 9)) OVER so_far, 2)::DOUBLE AS old_ytd,
        round(sum(new_value::DECIMAL(38, 9)) OVER so_far, 2)::DOUBLE AS new_ytd
    FROM merged
    WINDOW so_far AS (
        PARTITION BY version_fpm, imputation, organisation, ressource, indicateurs_analyse,
            periode[:4]
        ORDER BY periode
    )
)
SELECT * EXCLUDE (old_value, new_value, old_ytd, new_ytd),
    if(old_value IS NULL, 'insert', if(new_value IS NULL, 'delete', 'update')) AS change_type,
    new_value AS value_num, if(new_value IS NULL, NULL, new_ytd) AS ytd
FROM accumulated
WHERE old_value IS DISTINCT FROM new_value
    OR (new_value IS NOT NULL AND old_ytd IS DISTINCT FROM new_ytd)

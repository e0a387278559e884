SELECT periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse,
    if(update_id IS NULL, c.value_num, w.value_num) AS value_num, update_id AS last_update_id
FROM cells c FULL JOIN latest_writes w
    USING (periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse)
WHERE periode <> '~' AND (update_id IS NULL OR w.value_num IS NOT NULL)

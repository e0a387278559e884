SELECT version_fpm, periode, organisation,
    round(sum(coalesce(v, 0)::DECIMAL(38, 9)), 2)::DOUBLE AS exported_eur,
    round(sum(coalesce(if(update_id IS NULL, v, value_num), 0)::DECIMAL(38, 9)), 2)::DOUBLE
        AS live_eur,
    count(update_id) AS n_edited_cells
FROM base FULL JOIN latest_writes
    USING (periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse)
WHERE indicateurs_analyse = 'Production (€ HT)'
    AND regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])')
    AND imputation IN (FROM imputation_leaves)
    AND organisation IN (FROM organisation_leaves)
    AND ressource IN (FROM ressource_leaves)
GROUP BY ALL

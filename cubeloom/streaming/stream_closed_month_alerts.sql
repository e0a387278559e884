SELECT update_id, author, version_fpm, periode, imputation, indicateurs_analyse, value_num,
    date_diff('month', (periode || '-01')::DATE, (currentmonth || '-01')::DATE)::INT AS months_back,
    cdp
FROM writes JOIN closing_versions USING (version_fpm) LEFT JOIN imputations USING (imputation)
WHERE type_version = 'Production' AND periode < currentmonth
    AND regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])')

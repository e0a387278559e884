SELECT periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse,
    value_num, update_id, entered_at, author, n_writes
FROM latest_writes

SELECT *, median(abs(tjm - peer_median)) OVER (PARTITION BY version_fpm, poste) AS peer_mad
FROM (
    SELECT periode, version_fpm, imputation, organisation, ressource, poste, v AS tjm,
        median(v) OVER (PARTITION BY version_fpm, poste) AS peer_median
    FROM base JOIN resources USING (ressource)
    WHERE measure = 'TJM Mensuel' AND v > 0 AND ressource IN (FROM persons)
)
QUALIFY peer_mad > 0 AND abs(tjm - peer_median) > 5 * peer_mad

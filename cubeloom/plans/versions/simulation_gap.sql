WITH production AS (FROM base WHERE measure = 'Production (€ HT)'),
filled AS (FROM versions WHERE version_fpm IN (SELECT version_fpm FROM production)),
pairs AS (
    SELECT s.version_fpm, max(p.version_fpm) AS baseline_version
    FROM filled s JOIN filled p USING (currentmonth)
    WHERE s.type_version = 'Simulation' AND p.type_version = 'Production'
    GROUP BY ALL
)
SELECT *, round((simulated_eur - baseline_eur)::DECIMAL(38, 9), 2)::DOUBLE AS gap_eur
FROM (
    SELECT p.version_fpm, periode, imputation, baseline_version,
        sum(if(c.version_fpm = p.version_fpm, v, 0)) AS simulated_eur,
        sum(if(c.version_fpm = baseline_version, v, 0)) AS baseline_eur
    FROM pairs p JOIN production c ON c.version_fpm IN (p.version_fpm, baseline_version)
    GROUP BY ALL
)

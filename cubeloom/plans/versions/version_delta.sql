WITH production AS (FROM base WHERE measure = 'Production (€ HT)'),
pairs AS (
    SELECT version_fpm, previousfpm
    FROM versions
    WHERE version_fpm IN (SELECT version_fpm FROM production)
        AND previousfpm IN (SELECT version_fpm FROM production)
),
newer AS (
    SELECT periode, version_fpm, imputation, organisation, ressource, previousfpm, v AS value_now
    FROM production JOIN pairs USING (version_fpm)
),
older AS (
    SELECT periode, p.version_fpm, imputation, organisation, ressource, previousfpm,
        v AS value_before
    FROM production c JOIN pairs p ON c.version_fpm = previousfpm
)
SELECT *,
    round((coalesce(value_now, 0) - coalesce(value_before, 0))::DECIMAL(38, 9), 2)::DOUBLE AS delta,
    if(value_before IS NULL, 'added',
        if(value_now IS NULL, 'removed', if(delta = 0, 'same', 'changed')))
        AS change_type
FROM newer NATURAL FULL JOIN older

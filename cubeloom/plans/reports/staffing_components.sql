WITH RECURSIVE links AS (
    SELECT DISTINCT version_fpm, annee, ressource, imputation
    FROM base
    WHERE measure = 'Jours produits (J/H)' AND v > 0 AND ressource IN (FROM persons)
),
colleagues AS (
    SELECT DISTINCT version_fpm, annee, a.ressource, b.ressource AS colleague
    FROM links a JOIN links b USING (version_fpm, annee, imputation)
),
-- Only someone who is the least of all their colleagues can be the least of a pool.
reached AS (
    SELECT version_fpm, annee, ressource AS origin, ressource
    FROM colleagues
    GROUP BY ALL
    HAVING min(colleague) = ressource
    UNION
    SELECT version_fpm, annee, origin, colleague
    FROM reached JOIN colleagues USING (version_fpm, annee, ressource)
),
pools AS (SELECT version_fpm, annee, ressource, min(origin) AS pool_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT version_fpm, annee, pool_id, count(DISTINCT ressource) AS n_persons,
        count(DISTINCT imputation) AS n_imputations
    FROM pools NATURAL JOIN links
    GROUP BY ALL
)
FROM pools JOIN sizes USING (version_fpm, annee, pool_id)

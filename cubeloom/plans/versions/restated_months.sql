WITH pairs AS (
    SELECT n.version_fpm, n.previousfpm, n.version_year, o.currentmonth AS closed_through
    FROM versions n JOIN versions o ON o.version_fpm = n.previousfpm
    WHERE n.type_version = 'Production'
        AND n.version_fpm IN (SELECT version_fpm FROM base)
        AND o.version_fpm IN (SELECT version_fpm FROM base)
),
newer AS (
    SELECT version_fpm, periode, imputation, organisation, ressource, indicateurs_analyse, v AS v1
    FROM base JOIN pairs USING (version_fpm)
    WHERE annee = version_year AND periode <= closed_through
),
older AS (
    SELECT p.version_fpm, periode, imputation, organisation, ressource, indicateurs_analyse, v AS v0
    FROM base JOIN pairs p ON base.version_fpm = previousfpm
    WHERE annee = version_year AND periode <= closed_through
)
SELECT version_fpm, periode, indicateurs_analyse, count(*) FILTER (v0 IS NULL) AS n_added,
    count(*) FILTER (v1 IS NULL) AS n_removed, count(*) FILTER (v0 <> v1) AS n_changed,
    round(sum((coalesce(v1, 0) - coalesce(v0, 0))::DECIMAL(38, 9)), 2)::DOUBLE AS net_change
FROM newer NATURAL FULL JOIN older
GROUP BY ALL
HAVING n_added + n_removed + n_changed > 0

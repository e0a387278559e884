WITH lines AS (
    SELECT version_fpm, annee, periode, imputation, organisation, ressource,
        max(v) FILTER (measure = 'Prod_val_regie') AS p,
        max(v) FILTER (measure = 'Jours_produits_regie') AS d
    FROM base
    GROUP BY ALL
    HAVING p IS NOT NULL
),
pairs AS (
    SELECT version_fpm, previousfpm, version_year AS annee
    FROM versions
    WHERE (version_fpm, version_year) IN (SELECT version_fpm, annee FROM lines)
        AND (previousfpm, version_year) IN (SELECT version_fpm, annee FROM lines)
),
matched AS (
    SELECT *, coalesce(d0 <> 0 AND d1 <> 0, false) AS is_priced
    FROM (
        SELECT version_fpm, periode, imputation, organisation, ressource, p AS p1, d AS d1
        FROM lines JOIN pairs USING (version_fpm, annee)
    ) NATURAL FULL JOIN (
        SELECT pairs.version_fpm, periode, imputation, organisation, ressource, p AS p0, d AS d0
        FROM lines JOIN pairs ON lines.version_fpm = previousfpm AND lines.annee = pairs.annee
    )
)
SELECT version_fpm, organisation, round(sum(COLUMNS('_eur$')::DECIMAL(38, 10)), 4)::DOUBLE
FROM (
    SELECT version_fpm, organisation,
        coalesce(p0, 0) AS before_eur,
        if(p0 IS NULL, p1, 0) AS new_eur,
        if(p1 IS NULL, -p0, 0) AS lost_eur,
        if(is_priced, (d1 - d0) * p0 / d0, 0) AS volume_eur,
        if(is_priced, p1 - p0 - volume_eur, 0) AS rate_eur,
        if(is_priced, 0, coalesce(p1 - p0, 0)) AS other_eur,
        coalesce(p1, 0) AS now_eur
    FROM matched
)
GROUP BY ALL

WITH demand AS (
    SELECT version_fpm, periode, poste, sum(v) AS open_days,
        count(DISTINCT ressource) AS n_positions
    FROM base JOIN resources USING (ressource)
    WHERE measure = 'Jours produits (J/H)' AND v > 0 AND ressource IN (FROM open_positions)
    GROUP BY ALL
),
idle AS (
    SELECT version_fpm, periode, poste, ressource
    FROM base JOIN resources USING (ressource)
    WHERE ressource IN (FROM persons) AND v > 0
    GROUP BY ALL
    HAVING bool_or(measure = 'Effectif mensuel') AND NOT bool_or(measure = 'Jours produits (J/H)')
)
SELECT demand.*, count(ressource) AS n_idle_persons
FROM demand LEFT JOIN idle USING (version_fpm, periode, poste)
GROUP BY ALL

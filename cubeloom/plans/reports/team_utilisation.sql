WITH people AS (
    SELECT version_fpm, periode, organisation, annee, working_days, ressource, sum(v) AS n_days
    FROM base JOIN calendar USING (periode)
    WHERE measure = 'Jours Produits & Absences' AND ressource IN (FROM persons)
        AND working_days IS NOT NULL
    GROUP BY ALL
),
units AS (
    SELECT version_fpm, periode, organisation, annee, sum(n_days) AS used_days,
        count(*) AS n_persons, count(*) * max(working_days) AS capacity_days,
        count(*) FILTER (round(n_days::DECIMAL(38, 9), 2)::DOUBLE > working_days) AS n_overbooked
    FROM people
    GROUP BY ALL
)
SELECT * EXCLUDE (annee, n_overbooked), used_days / capacity_days AS utilisation,
    sum(used_days) OVER so_far / sum(capacity_days) OVER so_far AS utilisation_ytd, n_overbooked
FROM units
WINDOW so_far AS (PARTITION BY version_fpm, organisation, annee ORDER BY periode)

WITH clients AS (
    SELECT version_fpm, annee, client_id, round(sum(v::DECIMAL(38, 9)), 2)::DOUBLE AS production_eur
    FROM base JOIN imputations USING (imputation)
    WHERE measure = 'Production (€ HT)' AND client_id <> ''
    GROUP BY ALL
    HAVING production_eur > 0
)
SELECT *, rank() OVER largest_first::INT AS ranking,
    production_eur / sum(production_eur) OVER everyone AS share,
    sum(production_eur) OVER largest_first / sum(production_eur) OVER everyone AS cumulative_share
FROM clients
WINDOW everyone AS (PARTITION BY version_fpm, annee),
    largest_first AS (PARTITION BY version_fpm, annee ORDER BY production_eur DESC)

WITH production AS (
    FROM base JOIN closing_versions USING (version_fpm)
    WHERE measure = 'Production (€ HT)' AND type_version = 'Production'
),
closings AS (
    SELECT currentmonth AS periode, max(version_fpm) AS closer FROM production GROUP BY currentmonth
),
plans AS (
    FROM (SELECT DISTINCT version_fpm AS planner, currentmonth AS planned_in FROM production)
    JOIN closings ON periode > planned_in
),
points AS (
    SELECT planner, periode, imputation, organisation,
        date_diff('month', (planned_in || '-01')::DATE, (periode || '-01')::DATE)::INT AS horizon,
        sum(if(version_fpm = planner, v, 0)) AS forecast,
        sum(if(version_fpm = closer, v, 0)) AS actual
    FROM plans JOIN production USING (periode)
    WHERE version_fpm IN (planner, closer)
    GROUP BY ALL
)
SELECT organisation, horizon, count(*) AS n_points, sum(forecast) AS forecast_eur,
    sum(actual) AS actual_eur,
    round(sum(abs(forecast - actual)::DECIMAL(38, 9)), 2)::DOUBLE AS abs_error_eur,
    abs_error_eur / nullif(actual_eur, 0) AS error_rate
FROM points
GROUP BY organisation, horizon

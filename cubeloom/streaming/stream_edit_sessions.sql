WITH marked AS (
    SELECT *, entered_at > INTERVAL 30 MINUTE
        + lag(entered_at) OVER (PARTITION BY author ORDER BY entered_at) AS follows_pause
    FROM updates
    WHERE author IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY author ORDER BY entered_at) AS n
    FROM marked
)
SELECT author, min(entered_at) AS session_start, max(entered_at) AS session_end,
    count(*) AS n_updates, count(DISTINCT imputation) AS n_imputations
FROM numbered
GROUP BY author, n

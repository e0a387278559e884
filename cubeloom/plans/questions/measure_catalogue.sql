WITH members AS (
    SELECT member AS indicateurs_analyse,
        if((dimension, member) IN (FROM leaves), 'N', 'C') AS member_type
    FROM listed
    WHERE dimension = 'dim_indicateurs_analyse'
)
SELECT indicateurs_analyse, member_type, count(periode) AS n_rows,
    count(DISTINCT version_fpm) AS n_versions,
    min(periode) FILTER (regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])')) AS first_month,
    max(periode) FILTER (regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])')) AS last_month
FROM facts FULL JOIN members USING (indicateurs_analyse)
WHERE indicateurs_analyse IS NOT NULL
GROUP BY ALL

SELECT left(periode, 4) AS annee, coalesce(sum(c.working_days), 0) AS working_days,
    count(*)::INT AS n_months, (count(*) - count(c.working_days))::INT AS n_months_missing
FROM calendar c
GROUP BY ALL

SELECT to_timestamp(floor(epoch(entered_at) / 3600) * 3600) AS window_start, organisation,
    count(*) FILTER (NOT is_late) AS n_updates,
    count(*) FILTER (NOT is_late AND (is_blank OR value_num = 0)) AS n_clears,
    count(*) FILTER (is_late) AS n_late
FROM (SELECT *, saved_at > entered_at + INTERVAL 24 HOUR AS is_late FROM updates)
GROUP BY ALL

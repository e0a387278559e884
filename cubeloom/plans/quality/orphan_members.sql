WITH used AS (
    SELECT axis, member_name, count(*) AS n_rows
    FROM (UNPIVOT cube_analyse ON COLUMNS(* EXCLUDE value_raw) INTO NAME axis VALUE member_name)
    GROUP BY ALL
)
SELECT used.*, min(member) AS suggestion
FROM used LEFT JOIN listed ON dimension = 'dim_' || axis
    AND lower(nfc_normalize(trim(member, ' '))) = lower(nfc_normalize(trim(member_name, ' ')))
WHERE ('dim_' || axis, member_name) NOT IN (FROM listed)
GROUP BY ALL

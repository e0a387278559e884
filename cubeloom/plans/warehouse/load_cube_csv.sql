WITH lines AS (
    SELECT *, if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text)
        AS body
    FROM cube_csv
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(body || ',', '(("([^"]|"")*"|[^,"]*),){7}') THEN [
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(body || ',', '("([^"]|"")*"|[^,"]*),', 1)
    ] END AS fields
    FROM lines
),
headers AS (
    SELECT file_name, [
        list_position(fields, h) FOR h IN [
            'Période', 'Version FPM', 'Imputation', 'Organisation', 'Ressource',
            'Indicateurs Analyse', '#Value'
        ]
    ] AS places
    FROM split
    WHERE line_no = 1
),
judged AS (
    SELECT line_id, [fields[p] FOR p IN places] AS record,
        CASE
            WHEN list_count(places) IS DISTINCT FROM 7 THEN 'no_header'
            WHEN line_no = 1 THEN 'header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN fields IS NULL THEN 'malformed'
            WHEN coalesce(fields[places[1]], '~') = '~' THEN 'excluded'
            ELSE 'loaded'
        END AS status
    FROM split LEFT JOIN headers USING (file_name)
)
SELECT line_id, status, r[1] AS periode, r[2] AS version_fpm, r[3] AS imputation,
    r[4] AS organisation, r[5] AS ressource, r[6] AS indicateurs_analyse, r[7] AS value_raw,
    CASE
        WHEN regexp_full_match(r[7], ' *[-+.0-9eE]+ *') AND isfinite(try_cast(r[7] AS DOUBLE))
        THEN try_cast(r[7] AS DOUBLE)
    END AS value_num
FROM (SELECT *, if(status = 'loaded', record, NULL) AS r FROM judged)

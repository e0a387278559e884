WITH extracts(extract_name, step_no, first_header, last_header) AS (
    VALUES
        ('dim_periode', 1, ':parent', 'JoursOuvrés'),
        ('dim_version_fpm', 2, ':parent', 'Type Version'),
        ('dim_imputation', 3, ':parent', 'isActif'),
        ('dim_organisation', 4, ':parent', 'Groupe'),
        ('dim_ressource', 5, ':parent', 'Ancien Nom Complet'),
        ('dim_indicateurs_analyse', 6, ':parent', 'Alias'),
        ('cube_analyse', 7, 'Période', '#Value')
),
input_rows AS (
    SELECT dimension AS extract_name, true AS is_kept FROM hierarchy_rows
    UNION ALL
    SELECT 'cube_analyse', coalesce(trim(value_raw, ' '), '') <> '' AND value_num IS DISTINCT FROM 0
    FROM cube_rows
)
SELECT extract_name, step_no, count(*) FILTER (is_kept) AS n_rows,
    count(*) FILTER (NOT is_kept) AS n_dropped, first_header, last_header
FROM extracts LEFT JOIN input_rows USING (extract_name)
GROUP BY ALL

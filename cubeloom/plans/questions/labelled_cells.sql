WITH units AS (
    SELECT child, max(name) AS label FROM dim_organisation WHERE child <> '' GROUP BY ALL
),
kinds AS (
    SELECT child, max(alias) AS label FROM dim_indicateurs_analyse WHERE child <> '' GROUP BY ALL
)
SELECT cells.*,
    coalesce(nullif(versions.alias, ''), version_fpm) AS version_label,
    coalesce(nullif(imputations.name, ''), imputation) AS imputation_label,
    coalesce(nullif(units.label, ''), organisation) AS organisation_label,
    coalesce(nullif(nom_complet, ''), ressource) AS ressource_label,
    coalesce(nullif(kinds.label, ''), indicateurs_analyse) AS measure_label
FROM cells
LEFT JOIN versions USING (version_fpm)
LEFT JOIN imputations USING (imputation)
LEFT JOIN resources USING (ressource)
LEFT JOIN units ON units.child = organisation
LEFT JOIN kinds ON kinds.child = indicateurs_analyse
WHERE periode <> '~'

-- The terms that the SQL definitions of all jobs share.
WITH RECURSIVE

hierarchy_rows AS (
    SELECT 'dim_periode' AS dimension, parent, child, weight FROM dim_periode
    UNION ALL SELECT 'dim_version_fpm', parent, child, weight FROM dim_version_fpm
    UNION ALL SELECT 'dim_imputation', parent, child, weight FROM dim_imputation
    UNION ALL SELECT 'dim_organisation', parent, child, weight FROM dim_organisation
    UNION ALL SELECT 'dim_ressource', parent, child, weight FROM dim_ressource
    UNION ALL SELECT 'dim_indicateurs_analyse', parent, child, weight FROM dim_indicateurs_analyse
),

-- Every text in the data that is a number.
numbers AS (
    SELECT literal, try_cast(trim(literal, ' ') AS DOUBLE) + 0.0 AS value_num
    FROM (
        SELECT value_raw AS literal FROM cube_analyse
        UNION SELECT value_raw FROM cube_updates
        UNION SELECT weight FROM hierarchy_rows
    )
    WHERE regexp_full_match(literal, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(value_num)
),

-- Members and hierarchies.
listed AS (SELECT DISTINCT dimension, child AS member FROM hierarchy_rows WHERE child <> ''),
nodes AS (SELECT DISTINCT dimension, parent AS member FROM hierarchy_rows WHERE parent <> ''),
leaves AS (FROM listed EXCEPT FROM nodes),
real_leaves AS (FROM leaves WHERE member <> '~'),
imputation_leaves AS (SELECT member FROM real_leaves WHERE dimension = 'dim_imputation'),
organisation_leaves AS (SELECT member FROM real_leaves WHERE dimension = 'dim_organisation'),
ressource_leaves AS (SELECT member FROM real_leaves WHERE dimension = 'dim_ressource'),
open_positions AS (
    SELECT child FROM dim_ressource WHERE parent = 'RessourcesFutures' AND child <> ''
),
persons AS (
    FROM ressource_leaves WHERE member NOT IN ('Surproduction', 'Ressource~')
    EXCEPT FROM open_positions
),
edges AS (
    SELECT dimension, parent, child, coalesce(max(value_num), 1) AS weight
    FROM hierarchy_rows LEFT JOIN numbers ON literal = weight
    WHERE parent <> '' AND child <> ''
    GROUP BY ALL
),
walks AS (
    SELECT dimension, member AS ancestor, member AS descendant, [member] AS trail,
        1::DOUBLE AS weight
    FROM (FROM listed UNION FROM nodes)
    UNION ALL
    SELECT w.dimension, w.ancestor, e.child, list_append(w.trail, e.child), w.weight * e.weight
    FROM walks w JOIN edges e ON e.dimension = w.dimension AND e.parent = w.descendant
    WHERE NOT list_contains(w.trail, e.child)
),
reach AS (
    SELECT dimension, ancestor, descendant, min(len(trail) - 1)::INT AS depth, sum(weight) AS factor
    FROM walks
    GROUP BY ALL
),

-- Attributes: the greatest value of each column among a member's rows.
imputations AS (
    SELECT child AS imputation, max(COLUMNS(* EXCLUDE (parent, child, weight)))
    FROM dim_imputation WHERE child <> '' GROUP BY child
),
resources AS (
    SELECT child AS ressource, max(COLUMNS(* EXCLUDE (parent, child, weight, organisation)))
    FROM dim_ressource WHERE child <> '' GROUP BY child
),
versions AS (
    SELECT child AS version_fpm, max(annee) AS version_year,
        max(COLUMNS(* EXCLUDE (parent, child, weight, annee)))
    FROM dim_version_fpm WHERE child <> '' GROUP BY child
),
closing_versions AS (FROM versions WHERE regexp_full_match(currentmonth, '\d{4}-(0[1-9]|1[0-2])')),
calendar AS (
    SELECT child AS periode, max(previousmonth) AS month_before, max(previousyear) AS year_before,
        CASE WHEN max(jours_ouvres) > 0 THEN max(jours_ouvres) END AS working_days
    FROM dim_periode WHERE regexp_full_match(child, '\d{4}-(0[1-9]|1[0-2])') GROUP BY child
),

-- Rows, facts and cells.
cube_rows AS (SELECT c.*, value_num FROM cube_analyse c LEFT JOIN numbers ON literal = value_raw),
facts AS (FROM cube_rows WHERE periode <> '~'),
leaf_rows AS (
    FROM cube_rows
    WHERE imputation IN (FROM imputation_leaves)
        AND organisation IN (FROM organisation_leaves)
        AND ressource IN (FROM ressource_leaves)
),
cells AS (
    SELECT * EXCLUDE (value_raw, value_num), max(value_num) AS value_num
    FROM cube_rows WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
base AS (
    SELECT * EXCLUDE (value_raw, value_num), indicateurs_analyse AS measure,
        left(periode, 4) AS annee, max(value_num) AS v
    FROM leaf_rows
    WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(periode, '\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
),

-- The entry log.
updates AS (
    SELECT DISTINCT u.*, value_num, coalesce(trim(value_raw, ' '), '') = '' AS is_blank
    FROM cube_updates u LEFT JOIN numbers ON literal = value_raw
),
writes AS (
    SELECT * REPLACE (nullif(value_num, 0) AS value_num)
    FROM updates
    WHERE (is_blank OR value_num IS NOT NULL)
        AND periode || version_fpm || imputation || organisation || ressource || indicateurs_analyse
            IS NOT NULL
),
latest_writes AS (
    SELECT *, count(*) OVER cell AS n_writes
    FROM writes
    WINDOW cell AS (
        PARTITION BY periode, version_fpm, imputation, organisation, ressource, indicateurs_analyse
    )
    QUALIFY row_number() OVER (cell ORDER BY entered_at DESC, update_id DESC) = 1
),

-- The rows of the wide table: each line once per variant of its members' attributes.
wide_rows AS (
    FROM (
        SELECT periode, version_fpm, imputation, organisation, ressource,
            bool_or(indicateurs_analyse IS NOT NULL) AS has_measure,
            map_from_entries(
                list((indicateurs_analyse, v)) FILTER (indicateurs_analyse IS NOT NULL)
            ) AS cell
        FROM (
            SELECT * EXCLUDE (value_raw, value_num), max(value_num) AS v
            FROM facts WHERE length(periode) = 7 GROUP BY ALL
        )
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT DISTINCT child AS imputation, forfait_regie, is_projet, bu, cdp, client_id,
            client_name, name AS imputation_name
        FROM dim_imputation
    ) USING (imputation)
    LEFT JOIN (
        SELECT DISTINCT child AS version_fpm, annee AS fpm_annee, mois AS fpm_mois,
            alias AS fpm_alias, currentmonth AS fpm_currentmonth, previousfpm, nextfpm,
            type_version AS fpm_type
        FROM dim_version_fpm
    ) USING (version_fpm)
    LEFT JOIN (
        SELECT DISTINCT child AS periode, jours_ouvres FROM dim_periode WHERE jours_ouvres > 0
    ) USING (periode)
),

-- The built tables, and each of their rows with the tested columns that are null in it.
built_tables(table_name, n_columns, not_null_columns) AS (
    VALUES
        ('analyse', 8, ['periode', 'version_fpm', 'indicateurs_analyse']),
        ('analyse_calc', 64, ['periode', 'version_fpm', 'imputation']),
        ('dim_periode', 20, ['child']),
        ('dim_version_fpm', 16, ['child']),
        ('dim_imputation', 23, ['child']),
        ('dim_organisation', 10, ['child']),
        ('dim_ressource', 16, ['child']),
        ('dim_indicateurs_analyse', 5, ['child'])
),
built_rows AS (
    SELECT 'analyse' AS table_name, [
        if(version_fpm IS NULL, 'version_fpm', NULL),
        if(indicateurs_analyse IS NULL, 'indicateurs_analyse', NULL)
    ] AS null_columns
    FROM facts
    UNION ALL
    SELECT 'analyse_calc',
        [if(version_fpm IS NULL, 'version_fpm', NULL), if(imputation IS NULL, 'imputation', NULL)]
    FROM wide_rows
    UNION ALL
    SELECT dimension, [if(child IS NULL, 'child', NULL)] FROM hierarchy_rows
)


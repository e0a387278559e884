SELECT ancestor AS root, version_fpm, periode, sum(value_num) AS total,
    count(DISTINCT organisation)::INT AS n_leaves
FROM leaf_rows JOIN reach ON dimension = 'dim_organisation' AND descendant = organisation
WHERE indicateurs_analyse = 'Production (€ HT)' AND version_fpm IS NOT NULL
    AND regexp_full_match(periode, '\d{4}') AND (dimension, ancestor) IN (FROM listed)
GROUP BY ALL

SELECT dimension, array_to_string(trail, ' > ') AS path, ancestor AS root, descendant AS leaf,
    (len(trail) - 1)::INT AS depth, weight AS path_weight
FROM walks
WHERE dimension IN ('dim_imputation', 'dim_ressource', 'dim_organisation')
    AND (dimension, descendant) IN (FROM leaves)
    AND (dimension, ancestor) NOT IN (SELECT dimension, child FROM edges)

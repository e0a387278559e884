SELECT r.*, if(n.member IS NULL, 'N', 'C') AS type
FROM hierarchy_rows r LEFT JOIN nodes n ON n.dimension = r.dimension AND n.member = r.child
WHERE r.dimension NOT IN ('dim_imputation', 'dim_ressource')

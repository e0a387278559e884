SELECT *, if(child IN (SELECT member FROM nodes WHERE dimension = 'dim_imputation'), 'C', 'N')
    AS type
FROM dim_imputation

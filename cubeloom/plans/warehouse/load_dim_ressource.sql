SELECT *, if(child IN (SELECT member FROM nodes WHERE dimension = 'dim_ressource'), 'C', 'N')
    AS type
FROM dim_ressource

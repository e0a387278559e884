SELECT e.dimension, e.child AS member_name, 'cycle' AS finding
FROM edges e
JOIN reach r ON r.dimension = e.dimension AND r.ancestor = e.child AND r.descendant = e.parent
UNION
SELECT *, 'unlisted_parent' FROM (FROM nodes EXCEPT FROM listed)
UNION
SELECT dimension, child, 'multi_parent' FROM edges GROUP BY ALL HAVING count(*) > 1
UNION
SELECT dimension, child, 'repeated_edge'
FROM hierarchy_rows
WHERE parent <> '' AND child <> ''
GROUP BY dimension, child, parent
HAVING count(*) > 1
UNION
SELECT dimension, child, 'bad_weight'
FROM hierarchy_rows ANTI JOIN numbers ON literal = weight
WHERE parent <> '' AND child <> ''

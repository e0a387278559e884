SELECT dimension, ancestor, descendant, depth, (dimension, descendant) IN (FROM leaves) AS is_leaf
FROM reach

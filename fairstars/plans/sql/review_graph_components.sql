-- Every node takes over its neighbours' smallest label until none changes. Products sort before users.
WITH RECURSIVE
links AS (SELECT 'p' || product_id AS a, 'u' || user_id AS b FROM votes),
arcs AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
marks(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM arcs
    UNION ALL
    SELECT b, min(changed.label)
    FROM marks changed JOIN arcs ON a = changed.node JOIN recurring.marks known ON known.node = b
    WHERE changed.label < known.label GROUP BY b
)
SELECT if(node[1] = 'u', 'user', 'product') AS side, node[2:] AS id, label[2:] AS component,
    count(*) FILTER (node[1] = 'u') OVER (PARTITION BY label) AS n_users,
    count(*) FILTER (node[1] = 'p') OVER (PARTITION BY label) AS n_products
FROM marks

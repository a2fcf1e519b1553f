WITH RECURSIVE
links AS (SELECT DISTINCT 'p' || product_id AS a, 'u' || user_id AS b FROM finite_scores WHERE score > 0),
arcs AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
walk(step, node, n_links, n_nodes, value) AS (
    SELECT 0, a, count(*), count(*) OVER (), 1 / count(*) OVER () FROM arcs GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), n_nodes, 0.15 / n_nodes + 0.85 * sum(value / n_links)
    FROM walk JOIN arcs ON a = node WHERE step < 20 GROUP BY step, b, n_nodes
)
SELECT node[2:] AS product_id, n_links AS n_fans, value AS walk_score FROM walk WHERE step = 20 AND node[1] = 'p'

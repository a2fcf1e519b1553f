WITH RECURSIVE
entries AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM (SELECT DISTINCT * FROM dated)),
links AS (
    SELECT x.product_id AS a, y.product_id AS b FROM entries x JOIN entries y USING (user_id, rating, ts)
    GROUP BY a, b HAVING count(*) >= 4 AND 2 * count(*) >= any_value(least(x.size, y.size))
),
scores AS (SELECT product_id AS b, max(score) AS mnr FROM dated_scores GROUP BY product_id),
reach(a, b) AS (SELECT b, b FROM scores UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS product_id, min(b) AS group_id, count(*) AS n_listings, max(mnr) AS group_mnr
FROM reach JOIN scores USING (b) GROUP BY a

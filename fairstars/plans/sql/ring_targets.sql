WITH
outside AS (
    SELECT product_id, count(DISTINCT user_id) AS n_outsiders, avg(rating) AS outside_avg
    FROM finite ANTI JOIN rings USING (user_id) GROUP BY product_id
),
targets AS (
    SELECT ring_id, product_id, count(DISTINCT user_id) AS n_members, avg(rating) AS ring_avg
    FROM finite JOIN rings USING (user_id) GROUP BY ALL HAVING n_members >= 3
)
SELECT targets.*, coalesce(n_outsiders, 0) AS n_outsiders, outside_avg, ring_avg - outside_avg AS push
FROM targets LEFT JOIN outside USING (product_id)

SELECT CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS level,
    category, brand, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
    count(DISTINCT product_id) AS n_products, avg(rating) AS avg_rating, avg((score > 0)::INT) AS above_mean_share,
    max(score) AS max_score
FROM finite_scores LEFT JOIN product_catalog USING (product_id)
GROUP BY ROLLUP (category, brand) HAVING count(*) > 0

SELECT user_id, list(product_id ORDER BY product_id) AS products, avg(rating) AS avg_rating
FROM rated GROUP BY user_id

SELECT user_id, page, list(product_id ORDER BY product_id) AS products
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY product_id) - 1) // 100 AS page FROM rated)
GROUP BY user_id, page

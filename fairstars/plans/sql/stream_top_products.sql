SELECT (row_number() OVER (ORDER BY max(score) DESC, product_id))::INT AS position, product_id, max(score) AS mnr
FROM (SELECT product_id, rating - avg(rating) OVER (PARTITION BY user_id) AS score FROM finite_events)
GROUP BY product_id QUALIFY position <= 10

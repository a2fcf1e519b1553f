SELECT user_id, product_id, last(rating ORDER BY ts NULLS FIRST, rating) AS rating, max(ts) AS ts,
    first(rating ORDER BY ts NULLS FIRST, rating) AS first_rating, count(*) AS n_reviews
FROM finite GROUP BY user_id, product_id

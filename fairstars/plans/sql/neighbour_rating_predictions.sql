WITH wanted AS (SELECT DISTINCT user_id, product_id FROM review_feed WHERE product_id IS NOT NULL),
evidence AS (
    SELECT wanted.*, similarity, value
    FROM wanted JOIN product_similarities USING (product_id)
    JOIN votes ON votes.user_id = wanted.user_id AND votes.product_id = neighbour_id
)
SELECT user_id, product_id, count(similarity) AS n_neighbours,
    least(5, greatest(1, any_value(user_mean) + coalesce(sum(similarity * value) / sum(similarity), 0))) AS prediction
FROM wanted JOIN (SELECT user_id, avg(rating) AS user_mean FROM finite GROUP BY user_id) USING (user_id)
LEFT JOIN evidence USING (user_id, product_id)
GROUP BY user_id, product_id

WITH rescored AS (
    SELECT product_id, rating - avg(rating) OVER (PARTITION BY user_id) AS score
    FROM (SELECT product_id, user_id, rating FROM finite UNION ALL SELECT product_id, user_id, rating FROM finite_events)
),
earlier AS (
    SELECT product_id, max(score) AS old_mnr, row_number() OVER (ORDER BY max(score) DESC, product_id) AS old_position
    FROM finite_scores GROUP BY product_id
),
later AS (
    SELECT product_id, max(score) AS new_mnr, row_number() OVER (ORDER BY max(score) DESC, product_id) AS new_position
    FROM rescored GROUP BY product_id
)
SELECT product_id, old_mnr, new_mnr, old_position, new_position FROM later LEFT JOIN earlier USING (product_id)

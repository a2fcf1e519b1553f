WITH activity AS (
    SELECT 'user' AS side, count(*) AS n_reviews FROM finite GROUP BY user_id
    UNION ALL SELECT 'product', count(*) FROM finite GROUP BY product_id
)
SELECT DISTINCT side, n_reviews, count(*) OVER (PARTITION BY side, n_reviews) AS n_ids,
    count(*) OVER busier / count(*) OVER everyone AS id_share,
    sum(n_reviews) OVER busier / sum(n_reviews) OVER everyone AS review_share
FROM activity WINDOW everyone AS (PARTITION BY side), busier AS (PARTITION BY side ORDER BY n_reviews DESC)

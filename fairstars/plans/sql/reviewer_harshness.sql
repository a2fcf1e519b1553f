WITH gaps AS (
    SELECT user_id, rating - (sum(rating) OVER product - sum(rating) OVER own)
        / nullif(count(*) OVER product - count(*) OVER own, 0) AS gap
    FROM finite WINDOW product AS (PARTITION BY product_id), own AS (PARTITION BY product_id, user_id)
)
SELECT user_id, count(*) AS n_reviews, count(gap) AS n_compared, avg(gap) AS avg_gap, avg(abs(gap)) AS avg_abs_gap
FROM gaps GROUP BY user_id

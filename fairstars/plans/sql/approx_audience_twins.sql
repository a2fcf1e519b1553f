WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n_users FROM votes QUALIFY n_users >= 5)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_common,
    count(*) / (any_value(a.n_users + b.n_users) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY product_a, product_b HAVING jaccard >= 0.5

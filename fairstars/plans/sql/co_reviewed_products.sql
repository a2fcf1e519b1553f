WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n_users FROM votes)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_common,
    count(*) * (SELECT count(DISTINCT user_id) FROM finite) / any_value(a.n_users * b.n_users) AS lift,
    count(*) FILTER (a.vote > b.vote) AS prefer_a, count(*) FILTER (b.vote > a.vote) AS prefer_b
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY product_a, product_b HAVING n_common >= 5

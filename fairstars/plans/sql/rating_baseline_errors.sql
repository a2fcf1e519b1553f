WITH learned AS (
    SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM finite WHERE rating BETWEEN 1 AND 5
),
users AS (SELECT DISTINCT user_id, user_mean FROM learned),
products AS (SELECT product_id, avg(rating) AS product_mean, avg(rating - user_mean) AS lead FROM learned GROUP BY ALL),
tested AS (SELECT *, (SELECT avg(rating) FROM learned) AS overall FROM finite_events WHERE rating BETWEEN 1 AND 5),
guesses AS (
    SELECT rating, unnest(['global', 'user', 'product', 'user_plus_product']) AS predictor,
        unnest([overall, coalesce(user_mean, overall), coalesce(product_mean, overall),
            coalesce(user_mean, overall) + coalesce(lead, 0)]) AS guess
    FROM tested LEFT JOIN users USING (user_id) LEFT JOIN products USING (product_id)
),
misses AS (SELECT *, rating - CASE WHEN guess < 1 THEN 1 WHEN guess > 5 THEN 5 ELSE guess END AS miss FROM guesses)
SELECT predictor, count(rating) AS n_events, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('global'), ('user'), ('product'), ('user_plus_product')) predictors(predictor)
LEFT JOIN misses USING (predictor) GROUP BY predictor

WITH weighted AS (SELECT *, pow(0.5, (1704067200 - ts) / (365 * 86400)) AS weight FROM dated WHERE ts <= 1704067200),
means AS (SELECT user_id, sum(weight * rating) / sum(weight) AS user_mean FROM weighted GROUP BY user_id)
SELECT product_id, sum(weight) AS weight_sum, sum(weight * (rating - user_mean)) / sum(weight) AS decayed_score
FROM weighted JOIN means USING (user_id) GROUP BY product_id

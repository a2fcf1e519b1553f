SELECT *, (rank() OVER (PARTITION BY user_id ORDER BY rating) - 1 + count(*) OVER (PARTITION BY user_id, rating) / 2)
    / count(*) OVER (PARTITION BY user_id) AS user_percentile
FROM finite

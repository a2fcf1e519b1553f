SELECT *, CASE WHEN min(rating) OVER author = max(rating) OVER author THEN 0
    ELSE (rating - avg(rating) OVER author) / stddev_pop(rating) OVER author END AS z_score
FROM finite WINDOW author AS (PARTITION BY user_id)

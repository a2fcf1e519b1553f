SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM rated GROUP BY user_id

SELECT user_id, count(*) AS n_reviews, count(event_id) AS n_new, sum(rating) AS rating_sum, avg(rating) AS avg_rating
FROM (SELECT * FROM finite UNION ALL BY NAME SELECT * FROM finite_events) GROUP BY user_id

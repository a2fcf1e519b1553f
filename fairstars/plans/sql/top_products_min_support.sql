SELECT product_id, count(DISTINCT user_id) AS n_users, max(score) AS mnr,
    (rank() OVER (ORDER BY max(score) DESC))::INT AS score_rank
FROM finite_scores WHERE user_reviews >= 5
GROUP BY product_id HAVING n_users >= 5 QUALIFY score_rank <= 10

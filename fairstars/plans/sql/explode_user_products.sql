SELECT user_id, product_id, user_mean AS avg_rating FROM rated_scores

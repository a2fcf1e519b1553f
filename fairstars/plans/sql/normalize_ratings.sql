SELECT product_id, user_id, rating, ts, score AS norm_rating FROM rated_scores

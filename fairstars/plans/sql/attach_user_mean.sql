SELECT user_id, product_id, favourable.rating, favourable.ts, user_mean AS avg_rating
FROM rated_scores
LEFT JOIN (SELECT * FROM rated WHERE rating >= 4 OR isnan(rating)) favourable USING (user_id, product_id)

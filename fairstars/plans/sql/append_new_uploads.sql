SELECT product_id, user_id, rating, ts FROM judged_uploads WHERE status = 'accepted'
EXCEPT
SELECT product_id, user_id, rating, ts FROM reviews

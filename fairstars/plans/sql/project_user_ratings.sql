SELECT user_id, rating, product_id FROM reviews

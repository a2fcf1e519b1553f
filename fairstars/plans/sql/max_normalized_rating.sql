SELECT product_id, max(score) AS mnr FROM rated_scores GROUP BY product_id

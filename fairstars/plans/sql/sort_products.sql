SELECT position, product_id, mnr FROM ranked_products ORDER BY position

SELECT position::INT AS position, product_id, mnr FROM ranked_products WHERE position <= 10

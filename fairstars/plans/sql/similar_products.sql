SELECT product_id, (row_number() OVER closest)::INT AS position, neighbour_id, n_common, similarity
FROM product_similarities WINDOW closest AS (PARTITION BY product_id ORDER BY similarity DESC, neighbour_id)
QUALIFY position <= 10

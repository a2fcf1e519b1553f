SELECT category, (row_number() OVER (PARTITION BY category ORDER BY mnr DESC, product_id))::INT AS position,
    product_id, title, mnr
FROM (SELECT product_id, max(score) AS mnr FROM finite_scores GROUP BY product_id)
LEFT JOIN product_catalog USING (product_id)
QUALIFY position <= 10

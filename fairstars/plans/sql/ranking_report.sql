-- DuckDB prints a double as the report does for magnitudes from 0.001 up to ten million, and for zero.
SELECT position::INT AS position, '(' || product_id || ',' || if(isnan(mnr), 'NaN', mnr::VARCHAR) || ')' AS line
FROM ranked_products WHERE position <= 10

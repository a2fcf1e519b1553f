WITH years AS (
    SELECT unnest(generate_series(year(min(review_day)), year(max(review_day)))) AS as_of_year FROM dated_scores
),
rescored AS (
    SELECT as_of_year, product_id, rating - avg(rating) OVER (PARTITION BY as_of_year, user_id) AS score
    FROM years JOIN dated_scores ON year(review_day) <= as_of_year
)
SELECT as_of_year::INT AS as_of_year,
    (row_number() OVER (PARTITION BY as_of_year ORDER BY max(score) DESC, product_id))::INT AS position,
    product_id, max(score) AS mnr
FROM rescored GROUP BY as_of_year, product_id QUALIFY position <= 10

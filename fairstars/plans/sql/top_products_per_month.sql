WITH monthly AS (
    SELECT date_trunc('month', review_day)::DATE AS month_start, product_id, max(score) AS mnr, count(*) AS n_reviews
    FROM dated_scores GROUP BY ALL
)
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY mnr DESC, product_id))::INT AS position,
    product_id, mnr, n_reviews
FROM monthly QUALIFY position <= 10

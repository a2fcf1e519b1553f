SELECT product_id, count(*) AS n_reviews, regr_slope(score, ts / (365 * 86400)) AS slope_per_year
FROM dated_scores GROUP BY product_id HAVING count(*) >= 10 AND count(DISTINCT review_day) >= 2

WITH days AS (
    SELECT product_id, review_day, count(*) AS n_reviews, avg(rating) AS avg_rating
    FROM dated_scores GROUP BY ALL HAVING count(*) >= 8
)
SELECT days.product_id, days.review_day, n_reviews, count(rating) AS prior_reviews, avg_rating, avg(rating) AS prior_avg
FROM days
LEFT JOIN dated_scores seen ON seen.product_id = days.product_id AND days.review_day - seen.review_day BETWEEN 1 AND 28
GROUP BY days.product_id, days.review_day, n_reviews, avg_rating HAVING 28 * n_reviews >= 5 * prior_reviews

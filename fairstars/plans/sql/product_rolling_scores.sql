SELECT days.product_id, days.review_day, count(*) AS n_reviews, avg(rating) AS avg_rating, max(score) AS mnr
FROM (SELECT DISTINCT product_id, review_day FROM dated_scores) days
JOIN dated_scores seen ON seen.product_id = days.product_id AND days.review_day - seen.review_day BETWEEN 0 AND 89
GROUP BY ALL

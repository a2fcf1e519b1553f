SELECT product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
    [count(*) FILTER (floor(rating) = 1), count(*) FILTER (floor(rating) = 2), count(*) FILTER (floor(rating) = 3),
        count(*) FILTER (floor(rating) = 4), count(*) FILTER (floor(rating) = 5)] AS star_counts,
    avg(score) AS avg_score, min(score) AS min_score, median(score) AS median_score, max(score) AS mnr,
    stddev_samp(score) AS sd_score
FROM finite_scores GROUP BY product_id

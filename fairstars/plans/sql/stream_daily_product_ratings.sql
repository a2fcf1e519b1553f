SELECT product_id, DATE '1970-01-01' + floor(ts / 86400)::INT AS review_day, count(*) AS n_reviews,
    avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM timely_events GROUP BY ALL

SELECT product_id, (floor(ts / 3600)::BIGINT - hours_back) * 3600 AS window_start, count(*) AS n_reviews,
    count(*) FILTER (rating <= 2) AS n_low
FROM (SELECT *, unnest(range(6)) AS hours_back FROM timely_events)
GROUP BY ALL HAVING n_low >= 5 AND 2 * n_low > n_reviews

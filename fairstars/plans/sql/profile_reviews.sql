SELECT count(*) AS n_rows,
    count(*) FILTER (product_id IS NULL OR user_id IS NULL OR rating IS NULL OR ts IS NULL) AS n_incomplete,
    count(*) FILTER (rating NOT IN (1, 2, 3, 4, 5)) AS n_off_scale,
    count(*) FILTER (ts < epoch(DATE '1990-01-01') OR ts >= epoch(DATE '2100-01-01')) AS n_bad_time,
    count(*) FILTER (regexp_matches(product_id, '^$|^ | $') OR regexp_matches(user_id, '^$|^ | $')) AS n_odd_ids,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS n_exact_repeats,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT product_id) AS n_products,
    (
        SELECT count(*) FROM (
            SELECT 1 FROM reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY user_id, product_id HAVING count(*) > 1
        )
    ) AS n_repeated_pairs
FROM reviews

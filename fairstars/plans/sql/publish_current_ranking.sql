WITH pooled AS (SELECT * FROM finite UNION ALL SELECT product_id, user_id, rating, ts FROM finite_events),
winners AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, change_id DESC) = 1
), changed AS (
    SELECT r.* FROM pooled r
    ANTI JOIN winners w ON w.user_id = r.user_id AND w.product_id = r.product_id AND (r.ts IS NULL OR r.ts <= w.ts)
    UNION ALL
    SELECT w.product_id, w.user_id, w.rating, w.ts FROM winners w
    ANTI JOIN pooled r ON w.user_id = r.user_id AND w.product_id = r.product_id AND r.ts > w.ts
    WHERE kind = 'upsert'
), scored AS (
    SELECT product_id, rating - avg(rating) OVER (PARTITION BY user_id) AS score
    FROM changed ANTI JOIN (SELECT user_id FROM reviewer_labels WHERE is_shill) USING (user_id)
)
SELECT row_number() OVER (ORDER BY max(score) DESC, product_id) AS position, product_id, count(*) AS n_reviews,
    max(score) AS mnr
FROM scored GROUP BY product_id

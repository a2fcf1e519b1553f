WITH winners AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, change_id DESC) = 1
)
SELECT r.*, NULL::BIGINT AS change_id FROM reviews r
ANTI JOIN winners w ON w.user_id = r.user_id AND w.product_id = r.product_id AND (r.ts IS NULL OR r.ts <= w.ts)
UNION ALL
SELECT w.product_id, w.user_id, w.rating, w.ts, change_id FROM winners w
ANTI JOIN reviews r ON w.user_id = r.user_id AND w.product_id = r.product_id AND r.ts > w.ts
WHERE kind = 'upsert'

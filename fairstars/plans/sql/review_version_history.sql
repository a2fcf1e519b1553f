WITH entries AS (
    SELECT * FROM (
        SELECT user_id, product_id, ts, NULL AS change_id, rating FROM finite WHERE ts IS NOT NULL
        UNION ALL SELECT user_id, product_id, ts, change_id, if(kind = 'upsert', rating, NULL) FROM valid_changes
    ) QUALIFY row_number() OVER (PARTITION BY user_id, product_id, ts ORDER BY change_id DESC NULLS LAST, rating DESC) = 1
), turns AS (
    SELECT * FROM entries QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, product_id ORDER BY ts)
)
SELECT user_id, product_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id, product_id ORDER BY ts) AS valid_to,
    rating
FROM turns QUALIFY rating IS NOT NULL

WITH liked AS (
    SELECT user_id, product_id, max(score) AS best_score, max(ts) AS last_ts
    FROM finite_scores GROUP BY ALL HAVING best_score > 0
)
SELECT user_id, (row_number() OVER favourites)::INT AS position, product_id, best_score, last_ts
FROM liked WINDOW favourites AS (PARTITION BY user_id ORDER BY best_score DESC, last_ts DESC NULLS LAST, product_id)
QUALIFY position <= 3

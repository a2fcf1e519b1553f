WITH best AS (
    SELECT product_id, score AS mnr, user_id, rating, ts, user_reviews FROM finite_scores
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY score DESC, user_id, ts NULLS LAST) = 1
)
SELECT *, (
    SELECT max(score) FROM finite_scores other WHERE other.product_id = best.product_id AND other.user_id <> best.user_id
) AS runner_up
FROM best

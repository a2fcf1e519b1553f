WITH pairs AS (
    SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS n_common,
        round(sum(a.value * b.value) / nullif(sqrt(sum(a.value ** 2) * sum(b.value ** 2)), 0), 9) AS similarity
    FROM votes a JOIN votes b ON a.product_id = b.product_id AND a.user_id <> b.user_id
    GROUP BY ALL HAVING n_common >= 5 AND similarity > 0
)
SELECT user_id, (row_number() OVER closest)::INT AS position, neighbour_id, n_common, similarity
FROM pairs WINDOW closest AS (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id)
QUALIFY position <= 5

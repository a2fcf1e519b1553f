WITH RECURSIVE
arcs AS (
    SELECT 'user' AS side, user_id AS id, 'product' AS to_side, product_id AS to_id, vote FROM votes
    UNION ALL SELECT 'product', product_id, 'user', user_id, vote FROM votes
),
passes(pass, side, id, n_votes, value) AS (
    SELECT DISTINCT 0, 'user', user_id, 0::BIGINT, 1::DOUBLE FROM votes
    UNION ALL
    SELECT pass + 1, to_side, to_id, count(*),
        if(to_side = 'product', sum(vote * value) / sum(value), 1 / (1 + avg((vote - value) ** 2)))
    FROM passes JOIN arcs USING (side, id) WHERE pass < 20 GROUP BY pass, to_side, to_id
)
SELECT side, id, n_votes, value FROM passes WHERE pass >= 19

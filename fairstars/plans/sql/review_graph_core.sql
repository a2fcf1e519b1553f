-- Each pass keeps the links whose two ends both had five links, and the recursion ends when a pass would keep all.
WITH RECURSIVE passes(pass, user_id, product_id, is_firm) AS (
    SELECT 0, user_id, product_id,
        least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY product_id)) >= 5
    FROM votes
    UNION ALL
    SELECT pass + 1, user_id, product_id,
        least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY product_id)) >= 5
    FROM (SELECT * FROM passes QUALIFY NOT bool_and(is_firm) OVER ()) WHERE is_firm
),
core AS (SELECT * FROM passes QUALIFY bool_and(is_firm) OVER (PARTITION BY pass))
SELECT 'user' AS side, user_id AS id, count(*) AS core_links FROM core GROUP BY user_id
UNION ALL SELECT 'product', product_id, count(*) FROM core GROUP BY product_id

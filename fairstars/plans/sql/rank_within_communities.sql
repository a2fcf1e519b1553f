SELECT community, row_number() OVER (PARTITION BY community ORDER BY max(score) DESC, product_id) AS position,
    product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, max(score) AS mnr
FROM finite_scores JOIN (SELECT DISTINCT user_id, community FROM community_members) USING (user_id)
WHERE community IS NOT NULL GROUP BY community, product_id

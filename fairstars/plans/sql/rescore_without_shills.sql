WITH marked AS (SELECT *, user_id IN (SELECT user_id FROM reviewer_labels WHERE is_shill) AS banned FROM finite_scores)
SELECT product_id, count(*) FILTER (banned) AS n_removed, count(*) FILTER (NOT banned) AS n_kept,
    max(score) AS mnr_before, max(score) FILTER (NOT banned) AS mnr_after,
    avg(rating) AS avg_before, avg(rating) FILTER (NOT banned) AS avg_after
FROM marked GROUP BY product_id HAVING n_removed > 0

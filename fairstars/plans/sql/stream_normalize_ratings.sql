SELECT event_id, product_id, user_id, user_mean IS NOT NULL AS known_user,
    rating - coalesce(user_mean, overall) AS norm_rating, archive_mnr,
    coalesce(norm_rating > archive_mnr, false) AS is_record
FROM (SELECT *, (SELECT avg(rating) FROM finite) AS overall FROM finite_events)
LEFT JOIN (SELECT DISTINCT user_id, user_mean FROM finite_scores) USING (user_id)
LEFT JOIN (SELECT product_id, max(score) AS archive_mnr FROM finite_scores GROUP BY product_id) USING (product_id)

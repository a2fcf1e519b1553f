SELECT line_id, status, product_id, user_id, rating, ts FROM judged_uploads WHERE status = 'accepted'
UNION ALL
SELECT line_id, status, NULL, NULL, NULL, NULL FROM judged_uploads WHERE status <> 'accepted'

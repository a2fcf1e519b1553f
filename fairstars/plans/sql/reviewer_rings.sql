SELECT user_id, ring_id, ring_size, count(*) AS n_links
FROM rings JOIN (SELECT unnest([user_a, user_b]) AS user_id FROM lockstep_pairs) USING (user_id)
GROUP BY ALL

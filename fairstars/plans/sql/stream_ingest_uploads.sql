SELECT file_name, count(*) FILTER (status = 'accepted') AS n_accepted, count(*) - n_accepted AS n_rejected,
    coalesce(sum(rating) FILTER (status = 'accepted'), 0) AS rating_sum
FROM judged_uploads GROUP BY file_name

SELECT *, count(*) OVER earlier AS n_prior, avg(rating) OVER earlier AS prior_avg, rating - prior_avg AS norm_rating
FROM dated WINDOW earlier AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

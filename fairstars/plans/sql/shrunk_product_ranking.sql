SELECT *, row_number() OVER (ORDER BY round(shrunk_score, 9) DESC, product_id) AS position
FROM (SELECT product_id, count(*) AS n_users, sum(value) / (count(*) + 10) AS shrunk_score FROM votes GROUP BY ALL)

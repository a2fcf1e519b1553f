WITH measured AS (
    SELECT product_id, unnest(['avg_rating', 'avg_score', 'mnr']) AS measure,
        round(unnest([avg(rating), avg(score), max(score)]), 9) AS value
    FROM finite_scores GROUP BY product_id
),
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC, product_id) AS position,
        rank() OVER (PARTITION BY measure ORDER BY value) + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS place
    FROM measured
)
SELECT measure_a, measure_b, nullif(corr(a.place, b.place), 'NaN') AS spearman,
    (count(*) FILTER (a.position <= 100 AND b.position <= 100))::INT AS top_overlap
FROM (VALUES ('avg_rating', 'avg_score'), ('avg_rating', 'mnr'), ('avg_score', 'mnr')) pairs(measure_a, measure_b)
LEFT JOIN ranks a ON a.measure = measure_a
LEFT JOIN ranks b ON b.measure = measure_b AND b.product_id = a.product_id
GROUP BY ALL

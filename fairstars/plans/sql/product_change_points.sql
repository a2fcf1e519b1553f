WITH splits AS (
    SELECT product_id, change_day,
        count(*) FILTER (review_day < change_day) AS n_before, count(*) FILTER (review_day >= change_day) AS n_after,
        avg(score) FILTER (review_day < change_day) AS score_before,
        avg(score) FILTER (review_day >= change_day) AS score_after
    FROM (SELECT DISTINCT product_id, review_day AS change_day FROM dated_scores) JOIN dated_scores USING (product_id)
    GROUP BY ALL HAVING n_before >= 10 AND n_after >= 10
)
SELECT *, abs(score_after - score_before) * sqrt(n_before * n_after / (n_before + n_after)) AS strength
FROM splits QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(strength, 9) DESC, change_day) = 1

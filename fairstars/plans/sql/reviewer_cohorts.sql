WITH members AS (
    SELECT *, date_trunc('month', min(review_day) OVER (PARTITION BY user_id))::DATE AS cohort FROM dated_scores
),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS size FROM members GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, review_day)::INT AS months_since, count(DISTINCT user_id) AS n_users,
    n_users / any_value(size) AS retention, avg(score) AS avg_score
FROM members JOIN sizes USING (cohort) GROUP BY cohort, months_since

-- Tables that the other statements in this folder build on.
WITH
rated AS (
    SELECT product_id, user_id, rating, ts FROM reviews
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
),
finite AS (SELECT * FROM rated WHERE isfinite(rating)),
dated AS (SELECT * FROM finite WHERE ts >= epoch(DATE '1990-01-01') AND ts < epoch(DATE '2100-01-01')),
rated_scores AS (
    SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean, rating - user_mean AS score FROM rated
),
finite_scores AS (
    SELECT *, count(*) OVER author AS user_reviews, avg(rating) OVER author AS user_mean, rating - user_mean AS score
    FROM finite WINDOW author AS (PARTITION BY user_id)
),
dated_scores AS (
    SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS score,
        DATE '1970-01-01' + (ts // 86400)::INT AS review_day
    FROM dated
),
ranked_products AS (
    SELECT row_number() OVER (ORDER BY max(score) DESC, product_id) AS position, product_id, max(score) AS mnr
    FROM rated_scores GROUP BY product_id
),
votes AS (
    SELECT user_id, product_id, avg(rating) AS vote, avg(rating) - any_value(user_mean) AS value
    FROM finite_scores GROUP BY ALL
),
product_similarities AS (
    SELECT a.product_id, b.product_id AS neighbour_id, count(*) AS n_common,
        round(sum(a.value * b.value) / nullif(sqrt(sum(a.value ** 2) * sum(b.value ** 2)), 0), 9) AS similarity
    FROM votes a JOIN votes b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING n_common >= 5 AND similarity > 0
),
lockstep_pairs AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT product_id) AS n_products
    FROM dated a JOIN dated b USING (product_id, rating)
    WHERE rating IN (1, 5) AND a.user_id < b.user_id AND abs(a.ts - b.ts) <= 172800
    GROUP BY ALL HAVING n_products >= 4
),
rings AS (
    WITH RECURSIVE
    links AS (SELECT user_a AS a, user_b AS b FROM lockstep_pairs UNION SELECT user_b, user_a FROM lockstep_pairs),
    reach(a, b) AS (SELECT a, a FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
    SELECT a AS user_id, min(b) AS ring_id, count(*) AS ring_size FROM reach GROUP BY a HAVING ring_size >= 3
),
upload_fields AS (
    SELECT *, string_split(line, ',') AS fields,
        CASE WHEN regexp_full_match(fields[3], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?\s*')
            THEN regexp_replace(fields[3], '[fFdD\s]', '', 'g')::DOUBLE END AS rating,
        CASE WHEN regexp_full_match(fields[4], '[+-]?\d+') THEN try_cast(fields[4] AS BIGINT) END AS ts
    FROM review_uploads
),
judged_uploads AS (
    SELECT line_id, file_name, fields[1] AS product_id, fields[2] AS user_id, rating, ts,
        CASE WHEN len(fields) < 4 THEN 'too_few_fields'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range'
            ELSE 'accepted' END AS status
    FROM upload_fields
),
valid_changes AS (
    SELECT *, lower(change_type) AS kind FROM review_changes
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
        AND (kind = 'delete' OR (kind = 'upsert' AND isfinite(rating)))
),
feed_events AS (SELECT DISTINCT *, floor(epoch(arrived_at))::BIGINT AS arrival FROM review_feed),
finite_events AS (SELECT * FROM feed_events WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating)),
timely_events AS (SELECT * FROM finite_events WHERE ts BETWEEN arrival - 86400 AND arrival)

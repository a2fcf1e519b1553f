WITH deliveries AS (
    SELECT *, floor(epoch(arrived_at))::BIGINT AS arrival,
        event_id IN (SELECT event_id FROM finite_events WHERE ts IS NOT NULL) AS is_valid
    FROM review_feed
)
SELECT DATE '1970-01-01' + floor(arrival / 86400)::INT AS arrival_day, count(DISTINCT event_id) AS n_events,
    count(*) - n_events AS n_redeliveries,
    count(DISTINCT event_id) FILTER (NOT is_valid) AS n_invalid,
    count(DISTINCT event_id) FILTER (is_valid AND ts > arrival) AS n_future_dated,
    count(DISTINCT event_id) FILTER (is_valid AND ts < arrival - 86400) AS n_late
FROM deliveries GROUP BY arrival_day

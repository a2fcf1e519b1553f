SELECT event_id, product_id, user_id, rating, ts, DATE '1970-01-01' + floor(arrival / 86400)::INT AS arrival_day,
    ts < arrival - 86400 AS is_late
FROM feed_events

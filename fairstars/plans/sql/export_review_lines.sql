SELECT *, coalesce(rating IS NOT NULL AND ts IS NOT NULL AND NOT regexp_matches(product_id || user_id, '[,\r\n]'), false)
    AS exported
FROM reviews

-- The nearest applying offer of each message.
SELECT event_id, user_id, offer_id, round(distance_km * 1000)::BIGINT AS distance_m
FROM {event_offers}
WHERE event_type = 'message'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY distance_m, offer_id) = 1

-- Every event tried against every offer.
SELECT e.event_id, e.user_id, e.event_type, e.time_utc, o.offer_id, o.category, {km e o} AS distance_km
FROM {positioned_events} e
JOIN {usable_offers} o ON e.time_utc >= o.valid_from AND e.time_utc < o.valid_to
WHERE distance_km <= o.radius_km

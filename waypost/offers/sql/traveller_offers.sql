-- The offers at the last event of users who were away from home.
SELECT e.user_id, o.offer_id, h.home_city, e.city AS act_city, o.category, o.distance_km
FROM {last_located_events} e
JOIN {home_city} h ON h.user_id = e.user_id AND h.home_city <> e.city
JOIN {event_offers} o ON o.event_id = e.event_id

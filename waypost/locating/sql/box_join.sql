-- Each event with every city whose box holds it.
SELECT e.event_id, e.user_id, c.city
FROM {distinct_events} e
LEFT JOIN cities c ON abs(e.latitude - c.latitude) < 0.01 AND abs(e.longitude - c.longitude) < 0.01

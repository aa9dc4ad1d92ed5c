-- Exact coordinates of at least one in 5,000 positioned events.
SELECT latitude, longitude, count(*) AS events_estimate
FROM {positioned_events}
GROUP BY latitude, longitude
QUALIFY count(*) * 5000 >= sum(count(*)) OVER ()

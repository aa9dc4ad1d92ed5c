-- Events too far from the one before to have been reached in time.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time_utc, event_id) AS place FROM {positioned_events}
), steps AS (
    SELECT b.event_id, b.user_id, a.event_id AS previous_event_id, {km a b} AS distance_km,
           (epoch_us(b.time_utc) - epoch_us(a.time_utc)) / 3600e6 AS hours
    FROM numbered a
    JOIN numbered b ON b.user_id = a.user_id AND b.place = a.place + 1
)
SELECT event_id, user_id, previous_event_id, distance_km, distance_km / nullif(hours, 0) AS speed_kmh
FROM steps
WHERE distance_km > 100 AND distance_km > 1000 * hours

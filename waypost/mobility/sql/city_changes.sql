-- Consecutive located events of a user in different cities.
WITH located AS {located_events}
SELECT b.event_id, b.user_id, row_number() OVER (PARTITION BY b.user_id ORDER BY b.place) AS change_no, b.time_utc,
       a.city AS previous_city, b.city, {km a b} AS distance_km
FROM located a
JOIN located b ON b.user_id = a.user_id AND b.place = a.place + 1
WHERE a.city <> b.city

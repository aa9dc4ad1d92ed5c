-- Messages by the sender's city and the recipient's last known one.
WITH located AS {located_events},
sightings AS (SELECT user_id, time_utc, arg_max(city, event_id) AS city FROM located GROUP BY ALL)
SELECT m.city AS from_city, s.city AS to_city, count(*) AS messages,
       count(DISTINCT m.user_id) AS senders, count(DISTINCT m.recipient_id) AS recipients
FROM (SELECT * FROM located WHERE event_type = 'message' AND recipient_id <> user_id) m
ASOF LEFT JOIN sightings s ON s.user_id = m.recipient_id AND s.time_utc <= m.time_utc
GROUP BY ALL

-- The events that have a city, numbered along each user's history.
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time_utc, event_id) AS place
FROM {zoned_events}
WHERE city IS NOT NULL

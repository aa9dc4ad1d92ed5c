-- Each located event beside the one before.
SELECT event_id, user_id, time_utc, city,
       lag(city) OVER history AS previous_city, lag(time_utc) OVER history AS previous_date
FROM {located_events}
WINDOW history AS (PARTITION BY user_id ORDER BY place)

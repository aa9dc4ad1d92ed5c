-- Each user's latest geotagged message.
SELECT user_id, event_id, time_utc, latitude, longitude, timezone
FROM {positioned_events}
WHERE event_type = 'message'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time_utc DESC, event_id DESC) = 1

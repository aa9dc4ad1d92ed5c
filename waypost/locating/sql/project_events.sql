-- Who, when and where of each located event.
SELECT event_id, user_id, time_utc, city AS act_city, latitude, longitude, timezone FROM {located_events}

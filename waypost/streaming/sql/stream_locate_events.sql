-- Every event once, with its city and local time.
SELECT event_id, user_id, event_type, time_utc, city AS act_city, local_time FROM {zoned_events}

-- Every event's city, distance from its centre and local time.
SELECT event_id, user_id, time_utc, city AS act_city, centre_km AS distance_km, timezone, local_time FROM {zoned_events}

-- Each user's last located event and visited cities.
SELECT user_id, city AS act_city, time_utc AS last_seen_at, local_time, travel_array, len(travel_array) AS travel_count
FROM {last_located_events} users
JOIN {travel_array} visits USING (user_id)

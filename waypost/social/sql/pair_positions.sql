-- Contacts with both users' positions.
WITH positions AS {last_positions}
SELECT user_left, user_right,
       a.latitude AS left_latitude, a.longitude AS left_longitude, a.timezone AS left_timezone,
       a.time_utc AS left_time_utc,
       b.latitude AS right_latitude, b.longitude AS right_longitude, b.timezone AS right_timezone,
       b.time_utc AS right_time_utc, {km a b} AS distance_km
FROM {contact_pairs}
LEFT JOIN positions a ON a.user_id = user_left
LEFT JOIN positions b ON b.user_id = user_right

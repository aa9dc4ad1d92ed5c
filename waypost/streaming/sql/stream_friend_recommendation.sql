-- The friend rule with the times of both positions.
WITH positions AS {last_positions}
SELECT user_left, user_right, distance_km, a.time_utc AS left_time_utc, b.time_utc AS right_time_utc
FROM {recommended_pairs}
JOIN positions a ON a.user_id = user_left
JOIN positions b ON b.user_id = user_right

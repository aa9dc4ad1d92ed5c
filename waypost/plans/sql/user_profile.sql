-- The user mart.
SELECT user_id, act_city, home_city, len(travel_array) AS travel_count, travel_array, local_time
FROM {current_city} users
JOIN {travel_array} visits USING (user_id)
LEFT JOIN {home_city} homes USING (user_id)

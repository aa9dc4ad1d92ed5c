-- Users at most 1 km apart.
SELECT * FROM {user_distances} WHERE user_left < user_right AND distance_km <= 1

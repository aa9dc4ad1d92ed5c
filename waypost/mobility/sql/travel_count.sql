-- The number of each user's cities.
SELECT user_id, count(*) AS travel_count FROM {visited_cities} GROUP BY user_id

-- Each user's cities by name.
SELECT user_id, list(city ORDER BY city) AS travel_array FROM {visited_cities} GROUP BY user_id

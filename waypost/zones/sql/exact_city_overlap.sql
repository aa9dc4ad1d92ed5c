-- The true numbers that the overlap sketches estimate.
WITH audiences AS (SELECT city, list(user_id) AS users FROM {visited_cities} GROUP BY city)
SELECT a.city AS city_left, b.city AS city_right, len(list_intersect(a.users, b.users)) AS shared,
       len(a.users) + len(b.users) - shared AS combined
FROM audiences a
JOIN audiences b ON a.city < b.city

-- Each home beside every city that its user stayed in.
SELECT user_id, home_city, city, count(*) AS stays, min(arrived_at) AS first_arrived_at
FROM {home_city} homes
JOIN {runs} stays USING (user_id)
GROUP BY ALL

-- The cities first reached by the time of each event.
WITH located AS {located_events},
firsts AS (SELECT user_id, city, min(place) AS place FROM located GROUP BY ALL)
SELECT e.event_id, e.user_id, list(f.city ORDER BY f.city) AS travel_array, count(*) AS travel_count
FROM located e
JOIN firsts f ON f.user_id = e.user_id AND f.place <= e.place
GROUP BY ALL

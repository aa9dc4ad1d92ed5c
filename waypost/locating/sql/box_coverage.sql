-- Each city's events, and those inside its box.
SELECT city, count(*) AS events,
       count(*) FILTER (abs(e.latitude - c.latitude) < 0.01 AND abs(e.longitude - c.longitude) < 0.01) AS events_in_box
FROM {located_events} e
JOIN cities c USING (city)
GROUP BY city

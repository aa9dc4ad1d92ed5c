-- The distances of each city's events from its centre.
SELECT city, count(*) AS events, avg(centre_km) AS mean_km, max(centre_km) AS max_km FROM {located_events} GROUP BY city

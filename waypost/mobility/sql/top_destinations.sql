-- Cities by arrivals.
SELECT city, count(*) AS arrivals, count(DISTINCT user_id) AS visitors,
       rank() OVER (ORDER BY count(*) DESC)::INT AS destination_rank
FROM {city_changes}
GROUP BY city

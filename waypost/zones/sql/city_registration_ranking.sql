-- Cities by registrations.
SELECT city, count(registration_id) AS registrations,
       count(DISTINCT user_id) FILTER (registration_id IS NOT NULL) AS registered_users,
       rank() OVER (ORDER BY count(registration_id) DESC)::INT AS registration_rank
FROM {located_events}
GROUP BY city

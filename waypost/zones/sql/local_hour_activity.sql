-- Activity by local weekday and hour.
SELECT city, isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM {located_events}
WHERE local_time IS NOT NULL
GROUP BY ALL

-- Events and users for every subset of three dimensions.
SELECT city, month_start, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM (SELECT *, date_trunc('month', time_utc)::DATE AS month_start FROM {located_events})
GROUP BY CUBE (city, month_start, event_type)
HAVING count(*) > 0

-- Each city's monthly audience by where it lives.
SELECT city, date_trunc('month', time_utc)::DATE AS month_start,
       count(DISTINCT user_id) FILTER (home_city = city) AS residents,
       count(DISTINCT user_id) FILTER (home_city <> city) AS visitors,
       count(DISTINCT user_id) FILTER (home_city IS NULL) AS unsettled
FROM {located_events} located
LEFT JOIN {home_city} homes USING (user_id)
GROUP BY ALL

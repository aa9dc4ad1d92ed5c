-- Each day joined to the 28 that end with it.
WITH active AS (SELECT DISTINCT city, time_utc::DATE AS day, user_id FROM {located_events})
SELECT d.city, d.day AS activity_date,
       count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT city, day FROM active) d
JOIN active a ON a.city = d.city AND a.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL

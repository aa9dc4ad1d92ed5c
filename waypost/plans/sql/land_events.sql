-- The log's totals per day.
SELECT time_utc::DATE AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (event_type = 'message') AS messages,
       count(*) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS positioned,
       min(time_utc) AS first_time, max(time_utc) AS last_time
FROM {distinct_events}
GROUP BY ALL

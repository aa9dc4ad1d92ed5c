-- Events of a user in a city, cut wherever more than 30 minutes pass.
WITH marked AS (
    SELECT *,
           time_utc > lag(time_utc) OVER (PARTITION BY user_id, city ORDER BY place) + INTERVAL 30 MINUTE AS after_break
    FROM {located_events}
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id, city ORDER BY place) AS session_no FROM marked
)
SELECT user_id, city, min(time_utc) AS started_at, max(time_utc) AS ended_at, count(*) AS events
FROM numbered
GROUP BY user_id, city, session_no

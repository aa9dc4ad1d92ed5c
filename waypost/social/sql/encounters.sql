-- Every two events of different users within 30 minutes and 1 km.
WITH positioned AS {positioned_events},
close_in_time AS (
    SELECT a, b
    FROM positioned a
    JOIN positioned b ON b.time_utc BETWEEN a.time_utc - INTERVAL 30 MINUTE AND a.time_utc + INTERVAL 30 MINUTE
)
SELECT a.user_id AS user_left, b.user_id AS user_right, count(DISTINCT a.event_id) AS left_events,
       count(DISTINCT a.time_utc::DATE) AS encounter_days, min(a.time_utc) AS first_at, max(a.time_utc) AS last_at
FROM close_in_time
WHERE if(a.user_id < b.user_id, {km a b}, NULL) <= 1
GROUP BY ALL

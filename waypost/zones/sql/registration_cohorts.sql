-- Active members per cohort and month since registering.
WITH registered AS (
    SELECT user_id, min(time_utc) AS registered_at FROM geo_events WHERE registration_id IS NOT NULL GROUP BY user_id
), members AS (
    SELECT r.user_id, date_trunc('month', registered_at)::DATE AS cohort_month, arg_min(e.city, e.place) AS city
    FROM registered r
    LEFT JOIN {located_events} e ON e.user_id = r.user_id AND e.time_utc >= r.registered_at
    GROUP BY ALL
), activity AS (
    SELECT city, cohort_month, date_diff('month', cohort_month, time_utc::DATE)::INT AS month_offset, cohort_users,
           count(DISTINCT user_id) AS active_users
    FROM (SELECT *, count(*) OVER (PARTITION BY city, cohort_month) AS cohort_users FROM members)
    JOIN geo_events USING (user_id)
    GROUP BY ALL
)
SELECT *, active_users / cohort_users AS retention FROM activity WHERE month_offset >= 0

-- Every stay spelled out day by day.
WITH days AS (
    SELECT user_id, city,
           unnest(generate_series(arrived_at::DATE, ended_at::DATE, INTERVAL 1 DAY))::DATE AS presence_date
    FROM {runs}
), present AS (
    SELECT city, presence_date, count(DISTINCT user_id) AS present_users FROM days GROUP BY ALL
), active AS (
    SELECT city, time_utc::DATE AS presence_date, count(DISTINCT user_id) AS users FROM {located_events} GROUP BY ALL
)
SELECT present.*, coalesce(users, 0) AS active_users FROM present LEFT JOIN active USING (city, presence_date)

-- All measures per zone, month and week.
SELECT city AS zone_id, year(time_utc)::INT AS year, month(time_utc)::INT AS month, week(time_utc)::INT AS week,
       date_trunc('week', time_utc)::DATE AS week_start,
       count(*) AS week_event, count(*) FILTER (event_type = 'message') AS week_message,
       count(reaction_id) AS week_reaction, count(subscription_id) AS week_subscription,
       count(registration_id) AS week_user, count(DISTINCT user_id) AS week_active_user
FROM {zoned_events}
GROUP BY ALL

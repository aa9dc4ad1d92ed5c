-- The whole seconds between each user's first and last event, in days.
SELECT user_id, date_sub('second', min(time_utc), max(time_utc)) / 86400 AS days_observed
FROM geo_events
GROUP BY user_id

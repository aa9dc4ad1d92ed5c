-- The city first left, after a gap of at least 27 days.
SELECT user_id, previous_city AS home_city, time_utc AS moved_at, gap_days AS days_in_city
FROM {city_change_gaps}
WHERE gap_days IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time_utc, event_id) = 1 AND gap_days >= 27

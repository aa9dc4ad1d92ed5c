-- Each user's moves against the time for which they were seen.
WITH spans AS (
    SELECT user_id, date_sub('second', min(time_utc), max(time_utc)) / 86400 AS days_observed
    FROM {located_events}
    GROUP BY user_id
)
SELECT user_id, count(event_id) AS trips, coalesce(sum(distance_km), 0) AS trip_km, days_observed,
       30 * count(event_id) / nullif(days_observed, 0) AS trips_per_30_days
FROM spans
LEFT JOIN {city_changes} moves USING (user_id)
GROUP BY user_id, days_observed

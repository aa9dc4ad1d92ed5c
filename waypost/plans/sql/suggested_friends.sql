-- The friend mart without the time of the run.
WITH seen AS (SELECT * FROM {zoned_events} zoned SEMI JOIN {last_positions} positions USING (event_id))
SELECT user_left, user_right, a.timezone AS left_timezone, b.timezone AS right_timezone,
       a.time_utc AS left_time_utc, b.time_utc AS right_time_utc, a.local_time
FROM {recommended_pairs}
JOIN seen a ON a.user_id = user_left
JOIN seen b ON b.user_id = user_right

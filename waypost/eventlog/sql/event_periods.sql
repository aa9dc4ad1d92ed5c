-- The calendar periods of each event.
SELECT event_id, time_utc, year(time_utc)::INT AS year, month(time_utc)::INT AS month, week(time_utc)::INT AS week,
       date_trunc('week', time_utc)::DATE AS week_start
FROM {distinct_events}

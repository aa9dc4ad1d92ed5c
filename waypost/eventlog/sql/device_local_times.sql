-- Each event's wall-clock time in its own zone.
SELECT e.event_id, e.time_utc, e.timezone, timezone(z.name, timezone('UTC', e.time_utc)) AS local_time
FROM {distinct_events} e
LEFT JOIN {iana_zones} z ON z.name = e.timezone

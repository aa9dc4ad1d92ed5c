-- The days since the event before, where the city changed.
SELECT *, if(city <> previous_city, date_sub('second', previous_date, time_utc) / 86400, NULL) AS gap_days
FROM {previous_event}

-- Each event's own position, or that of its user's latest earlier geotagged message.
WITH numbered AS (
    SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS positioned,
           row_number() OVER (PARTITION BY user_id ORDER BY time_utc, event_id) AS place
    FROM {distinct_events}
), sourced AS (
    SELECT e.event_id, e.user_id, if(e.positioned, e.event_id, m.event_id) AS source_event_id
    FROM numbered e
    ASOF LEFT JOIN (SELECT * FROM numbered WHERE positioned AND event_type = 'message') m
      ON m.user_id = e.user_id AND m.place < e.place
)
SELECT e.event_id, e.user_id, s.latitude, s.longitude, e.source_event_id
FROM sourced e
LEFT JOIN numbered s ON s.event_id = e.source_event_id

-- Each event's own position, or else its latest valid fix.
WITH best_fixes AS (
    SELECT * FROM position_fixes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY computed_at DESC, fix_id DESC) = 1
)
SELECT e.event_id, e.user_id,
       coalesce(own.latitude, fix.latitude) AS latitude, coalesce(own.longitude, fix.longitude) AS longitude,
       CASE WHEN own.event_id IS NOT NULL THEN 'device' WHEN fix.event_id IS NOT NULL THEN 'fix' ELSE 'none' END
           AS position_source
FROM {distinct_events} e
LEFT JOIN {positioned_events} own ON own.event_id = e.event_id
LEFT JOIN best_fixes fix ON fix.event_id = e.event_id

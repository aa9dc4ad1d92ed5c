-- The winning version of every event, with invalid positions as nulls.
WITH versions AS (
    SELECT * FROM event_deliveries
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND time_utc IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM geo_events
), winners AS (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS positioned
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_id IS NULL, load_date DESC, record_id DESC) = 1
)
SELECT * EXCLUDE (record_id, positioned)
         REPLACE (if(positioned, latitude, NULL) AS latitude, if(positioned, longitude, NULL) AS longitude)
FROM winners

-- The zone mart over a log whose positions have been filled in.
WITH filled AS (
    SELECT e.* REPLACE (i.latitude AS latitude, i.longitude AS longitude)
    FROM geo_events e
    JOIN {impute_locations} i USING (event_id)
)
SELECT * FROM (WITH geo_events AS (SELECT * FROM filled) SELECT * FROM {zone_events})

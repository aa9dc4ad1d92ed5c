-- One row per event.
SELECT DISTINCT * FROM geo_events

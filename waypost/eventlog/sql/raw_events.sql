-- The log as stored, copies included.
SELECT * FROM geo_events

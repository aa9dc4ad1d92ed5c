-- The positions rebuilt from the merged events.
WITH merged AS {merge_daily_events}
SELECT * FROM (WITH geo_events AS (SELECT * FROM merged) SELECT * FROM {last_positions})
